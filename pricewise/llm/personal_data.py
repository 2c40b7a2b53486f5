"""Personal data in texts, found by weak supervision.

Patterns propose spans of four kinds.  Labelers that look at the format, at
number rules, at lists of known names and prefixes and at the words around a
span vote on each.  Expectation-maximisation estimates from their agreement how
reliable each labeler is, and the resulting probabilities train the classifier
that decides from a span's own shape, length and words before it.  Spans that
fit a kind's strict rules are always kept, and those that break its rule on
digits never are.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.text import quoted
from pricewise.sources.workspace import fresh_dir, write_table

KINDS = ["email", "ip", "card", "phone"]

# Possessive quantifiers and guards at the start keep the time linear on long
# runs of one character; they do not change what is matched.
LOCAL_PART = "[A-Za-z0-9._%+-]"
STRICT = {
    "email": rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Written for people: ``name (at) host (dot) com`` and numbers without a country code.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[-.])[0-9]{3}[-.][0-9]{4}(?![0-9-])",
}
#: Text without these can't hold a match.
NEEDS = {("email", True): "@", ("phone", True): "+", ("email", False): "at"}

#: Words that announce personal data, in English, German, French and Spanish.
CONTEXT = {
    "email": "mail|contact|kontakt|write to|correo|adresse",
    "ip": "ip|host|server|address|adresse|login",
    "card": "card|visa|credit|karte|carte|tarjeta|payment",
    "phone": "phone|call|tel|mobile|fax|anruf|appel|llame",
}
#: Common domain endings, issuer prefixes of payment cards and country calling codes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|de|fr|es|uk|eu|io)$",
    "ip": r"^(?!0|10\.|127\.|192\.168\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65|35|36)",
    "phone": r"^\+?(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
LABELERS = ["format", "number", "known", "context", "alone"]
#: What the classifier sees of a span, each as one of so many values.
FEATURES = {"shape": 64, "length": 16, "word": 64}


def _matches(text: Column, kind: str, strict: bool) -> tuple[Column, Column]:
    """The matches of a pattern and the text between them, null where nothing can match."""
    pattern = (STRICT if strict else LOOSE)[kind]
    needed = NEEDS.get((kind, strict))
    possible = F.contains(text, F.lit(needed)) if needed else text.rlike("[0-9]")
    return F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), F.when(possible, F.split(text, pattern))


def candidate_spans(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``id, kind, strict, start, end, value, before, after`` of all matches, in code points, ``end`` exclusive."""
    text = F.coalesce(quoted(text_col), F.lit(""))
    sources = [(k, True) for k in KINDS] + [(k, False) for k in LOOSE]
    found = [F.struct(F.lit(k).alias("kind"), F.lit(s).alias("strict"), *[c.alias(n) for c, n in zip(_matches(text, k, s), ("values", "gaps"))]) for k, s in sources]
    by_pattern = docs.where(quoted(id_col).isNotNull()).select(quoted(id_col).alias("id"), F.explode(F.array(*found)).alias("f")).select("id", "f.*")
    span = lambda value, i: F.struct(
        i.alias("nth"),
        F.char_length(F.get("gaps", i)).cast("long").alias("gap"),
        value.alias("value"),
        F.lower(F.right(F.get("gaps", i), F.lit(40))).alias("before"),
        F.lower(F.left(F.get("gaps", i + 1), F.lit(40))).alias("after"),
    )
    spans = by_pattern.where(F.size("values") > 0).select("id", "kind", "strict", F.explode(F.transform("values", span)).alias("s")).select("id", "kind", "strict", "s.*")
    # Copies of a row come next to each other; only the first moves the position on.
    order = Window.partitionBy("id", "kind", "strict").orderBy("nth")
    repeated = F.coalesce(F.lag("nth").over(order) == F.col("nth"), F.lit(False))
    size = F.char_length("value").cast("long")
    return (
        spans.withColumn("step", F.when(repeated, 0).otherwise(F.col("gap") + size))
        .withColumn("end", F.sum("step").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .select("id", "kind", "strict", (F.col("end") - size).alias("start"), "end", "value", "before", "after")
        .distinct()
    )


def _digits() -> Column:
    return F.regexp_replace("value", "[^0-9]", "")


def _number_rule() -> Column:
    """The rule on the digits of each kind; emails have none."""
    parts = F.split("value", r"\.")
    small = F.forall(parts, lambda p: F.regexp_replace(p, "^0+(?=.)", "").rlike("^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.char_length(_digits())
    return (
        F.when(F.col("kind") == "ip", small)
        .when(F.col("kind") == "card", digits.between(13, 19) & F.call_function("luhn_check", _digits()))
        .when(F.col("kind") == "phone", digits.between(9, 15))
    )


def _by_kind(value: Column, patterns: dict[str, str]) -> Column:
    out = F.lit(None).cast("boolean")
    for kind, pattern in patterns.items():
        out = F.when(F.col("kind") == kind, value.rlike(pattern)).otherwise(out)
    return out


def with_votes(spans: DataFrame) -> DataFrame:
    """Adds one column for each labeler: 1 for personal data, 0 against, null for no opinion; and ``base``."""
    rule = _number_rule()
    # Numbers without a plus have no country code to look up.
    known = F.when(F.col("kind") == "card", _digits()).when((F.col("kind") != "phone") | F.col("strict"), F.col("value"))
    glued = F.col("before").rlike(r"[A-Za-z0-9=/_#]$") | F.col("after").rlike(r"^[A-Za-z0-9=/_#]")
    votes = {
        "format": F.when(F.col("strict"), True),
        "number": rule,
        "known": _by_kind(known, KNOWN),
        "context": F.when(_by_kind(F.col("before"), {k: rf"\b(?:{words})" for k, words in CONTEXT.items()}), True),
        "alone": F.when(glued, False),
    }
    return spans.withColumns({name: vote.cast("int") for name, vote in votes.items()} | {"base": F.col("strict") & F.coalesce(rule, F.lit(True))})


def with_features(spans: DataFrame) -> DataFrame:
    """Adds the values of ``FEATURES``: hashes of the span's outline and of the word before it, and its length."""
    outline = F.regexp_replace(F.regexp_replace("value", "[A-Za-z]+", "a"), "[0-9]+", "0")
    word = F.regexp_extract("before", "([a-z]+)[^a-z]*$", 1)
    hashed = lambda text, name: (F.crc32(text.cast("binary")) % FEATURES[name]).cast("int")
    length = F.least(F.floor(F.char_length("value") / 3), F.lit(FEATURES["length"] - 1)).cast("int")
    return spans.withColumns({"shape": hashed(outline, "shape"), "length": length, "word": hashed(word, "word")})


def estimate_reliability(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """Probability of personal data for each pattern of votes, by expectation-maximisation.

    ``patterns`` has every distinct pattern with its count.  Votes are taken as
    independent given the truth; each labeler has a hit rate and a false alarm
    rate, which start from trusting all labelers somewhat.
    """
    labelers = range(len(patterns[0][0])) if patterns else ()
    hit, alarm, share = [0.8 for _ in labelers], [0.3 for _ in labelers], 0.5
    truth: dict[tuple[int | None, ...], float] = {}
    for _ in range(rounds):
        for votes, _n in patterns:
            odds = math.log(share / (1 - share))
            for i, vote in enumerate(votes):
                if vote is not None:
                    odds += math.log(hit[i] / alarm[i]) if vote else math.log((1 - hit[i]) / (1 - alarm[i]))
            truth[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        yes = sum(n * truth[v] for v, n in patterns)
        no = sum(n * (1 - truth[v]) for v, n in patterns)
        share = (yes + 1) / (yes + no + 2)
        for i in labelers:
            voted = [(v, n) for v, n in patterns if v[i] is not None]
            hit[i] = (sum(n * truth[v] for v, n in voted if v[i]) + 4) / (sum(n * truth[v] for v, n in voted) + 5)
            alarm[i] = (sum(n * (1 - truth[v]) for v, n in voted if v[i]) + 1) / (sum(n * (1 - truth[v]) for v, n in voted) + 5)
    return truth


def train_classifier(examples: list[tuple[tuple[int, ...], int, float]], steps: int = 400) -> dict[str, list[float]]:
    """Logistic weights of each value of each feature, from (values, count, mean probability)."""
    sizes = list(FEATURES.values())
    weights = np.zeros(sum(sizes))
    if examples:
        values, counts, truth = map(np.array, zip(*examples))
        active, share = values + np.cumsum([0, *sizes[:-1]]), counts / counts.sum()
        for _ in range(steps):
            error = share * (1 / (1 + np.exp(-weights[active].sum(1))) - truth)
            weights -= 4.0 * (np.bincount(active.ravel(), np.repeat(error, len(sizes)), len(weights)) + 0.0001 * weights)
    return dict(zip(FEATURES, (part.tolist() for part in np.split(weights, np.cumsum(sizes)[:-1]))))


def _without_inner(spans: DataFrame) -> DataFrame:
    """Spans but for those that lie within another of their kind; base spans stay."""
    order = Window.partitionBy("id", "kind").orderBy("start", F.desc("end"), F.desc("base"))
    covered = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)) >= F.col("end")
    return spans.withColumn("inner", F.coalesce(covered, F.lit(False))).where("base or not inner").drop("inner")


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, kind, start, end, base`` of every span of personal data.

    ``base`` marks spans that fit the strict rules of their kind, which are kept
    whatever the classifier says.  Null texts and rows without an id have none;
    repeated rows give their spans once.
    """
    spans = with_features(with_votes(candidate_spans(docs, id_col, text_col))).drop("value", "before", "after")
    spans = write_table(spans, fresh_dir(docs.sparkSession, "spans"))
    # At most three to the power of the number of labelers for each kind.
    counted = spans.groupBy("kind", *LABELERS).count().collect()
    patterns = defaultdict(list)
    for row in counted:
        patterns[row["kind"]].append((tuple(row[name] for name in LABELERS), row["count"]))
    if not patterns:
        return spans.select("id", "kind", "start", "end", "base")

    named = lambda kind, votes: ",".join([kind, *["-" if v is None else str(v) for v in votes]])
    truth = {named(kind, votes): p for kind, seen in patterns.items() for votes, p in estimate_reliability(sorted(seen, key=str)).items()}
    votes = F.concat_ws(",", "kind", *[F.coalesce(F.col(name).cast("string"), F.lit("-")) for name in LABELERS])
    probability = F.element_at(F.create_map(*[F.lit(x) for pair in truth.items() for x in pair]), votes)
    # At most one row for each kind and combination of feature values.
    seen = spans.groupBy("kind", *FEATURES).agg(F.count(F.lit(1)).alias("n"), F.avg(probability).alias("p")).collect()

    accepted = F.lit(False)
    for kind in patterns:
        weights = train_classifier([(tuple(r[name] for name in FEATURES), r["n"], r["p"]) for r in seen if r["kind"] == kind])
        score = reduce(add, [F.get(F.lit(weights[name]), F.col(name)) for name in FEATURES])
        accepted = F.when(F.col("kind") == kind, score > 0).otherwise(accepted)
    allowed = F.coalesce(F.col("number") == 1, F.lit(True))
    return _without_inner(spans.where(F.col("base") | accepted & allowed).select("id", "kind", "start", "end", "base"))
