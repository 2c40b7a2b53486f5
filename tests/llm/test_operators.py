"""Each text operator against its plain version, on texts made up for the tests."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from pricewise.llm import class_model, decontamination, line_dedup, packing, personal_data, quality, simhash, spot_signatures, toxicity, web_archive
from pricewise.llm.labelled import labelled_sample, labelled_texts, with_likely_ids
from pricewise.llm.queries import toxicity_scores
from tests.llm import plain

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, id string, row int, n_lines int, hash string, words string, label int"
NOTICE = "All rights reserved by the Author."


def prose(seed, n=120):
    rng = random.Random(seed)
    words = ["the", "of", "and", "der", "la"] + ["".join(rng.choices("abdeilmnorst", k=rng.randint(3, 8))) for _ in range(60)]
    return " ".join(rng.choices(words, k=n))


PASSAGE = prose(900, 24)
TEXTS = [
    None,
    "",
    "\n\n",
    " \t ",
    "one",
    NOTICE + "\n" + prose(1),
    "  " + NOTICE.upper() + " \r\n" + prose(2) + "\n" + NOTICE,
    prose(3) + "\n" + prose(4),
    prose(3) + "\n" + prose(4),
    (prose(3) + "\n" + prose(4)).replace("the", "tha", 1),
    "ÀÉ Über\n" + prose(5) + " " + PASSAGE.title() + " " + prose(6),
    PASSAGE.replace(" ", ", "),
    prose(7, 9000),
    "x" * 5000,
    "mail a@b.co, a@b.cc_d@e.fr, 1.2.3.4.5 and 999.1.1.1, 4111 1111 1111 1111, 4111-1111-1111-1112, +1 (212) 555-0100 +49",
    "Write to jane.doe (at) example (dot) com or call (212) 555-0199 today",
]


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(TEXTS))


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with columns whose names clash with those that operators use, and one repeated row."""
    full = [(i, text, "x", 1, 7, "h", "w", None) for i, text in rows]
    return spark.createDataFrame(full + [full[6]], SCHEMA).repartition(3)


def test_repeated_lines_stay_in_the_first_document_only(docs, rows):
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "id", "row", "hash", "words", "label", "n_lines", "n_dropped"]
    want = plain.keep_first_lines(rows)
    found = got.collect()
    assert len(found) == len(rows) + 1
    for r in found:
        assert (r["n_lines"], r["n_dropped"], r["text"] or "") == want[r["doc_id"]]
    assert sum(r["n_dropped"] for r in found) > 3


def test_line_threshold_counts_documents(spark):
    docs = spark.createDataFrame([(i, f"shared by many\nown line {i}\nshared by many") for i in range(3)] + [(9, "own line 0")], "doc_id int, text string")
    kept = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs, min_documents=3).collect()}
    assert kept == {0: "shared by many\nown line 0\nshared by many", 1: "own line 1", 2: "own line 2", 9: "own line 0"}


def test_simhash_groups_equal_the_plain_ones(docs, rows):
    want = plain.simhash_components(rows)
    got = simhash.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["fingerprint"] % 2**64, r["component"]) for r in got} == want
    assert want[8][1] == 7


def test_close_pairs_miss_none(spark):
    rng = random.Random(5)
    values = [rng.getrandbits(64) for _ in range(30)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), k)) for v in values for k in (1, 2, 3, 4)]
    frame = spark.createDataFrame([(simhash._signed(v),) for v in values], "fingerprint long")
    got = {frozenset((r["a"] % 2**64, r["b"] % 2**64)) for r in simhash.close_pairs(frame).collect()}
    assert got == {frozenset((values[i], values[j])) for i, j in plain.word_pairs(len(values)) if 0 < (values[i] ^ values[j]).bit_count() <= 3}


def test_distances_to_references_discard_nearly_all_far_pairs(spark):
    rng = random.Random(6)
    start = [rng.getrandbits(64) for _ in range(40)]
    pairs = [(v, v ^ sum(1 << b for b in rng.sample(range(64), k))) for v in start for k in range(1, 33)]
    frame = spark.createDataFrame([tuple(map(simhash._signed, p)) for p in pairs], "a long, b long")
    near = simhash.may_be_close(*[simhash.reference_distances(frame[c]) for c in "ab"], 3)
    left = Counter((r["a"] ^ r["b"]) % 2**64 for r in frame.where(near).collect())
    bits = Counter(k.bit_count() for k in left.elements())
    assert all(bits[k] == len(start) for k in (1, 2, 3)) and max(bits) <= 9
    assert sum(bits.values()) < len(pairs) / 4


def test_packing_keeps_every_token_without_gaps(docs, rows):
    want = plain.token_pieces(rows, Tokenizer.from_file(TOKENIZER), 256)
    got = packing.pack_documents(docs, TOKENIZER, max_tokens=256, keep_ids=True).collect()
    assert {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in got} == want
    assert plain.packing_faults([(r["sequence_id"], r["offset"], r["length"]) for r in got], 256) == []
    assert all(len(r["ids"]) == r["length"] for r in got)
    assert len({r["sequence_id"] for r in got}) <= sum(r["length"] for r in got) // 256 + 2


def test_best_fit_plan_places_every_rank_once():
    rng = random.Random(3)
    for _ in range(40):
        counts = Counter(rng.randint(1, 50) for _ in range(rng.randint(1, 400)))
        placed = []
        for length, first, last, each, sequence, offset in packing.plan_best_fit(counts, 50):
            placed += [(sequence + i // each, offset + i % each * length, length) for i in range(last - first)]
        assert Counter(length for _, _, length in placed) == counts
        assert plain.packing_faults(placed, 50) == []


@pytest.mark.parametrize("limit", [decontamination.MAX_BROADCAST_WINDOWS, 0])
def test_benchmark_overlap_equals_the_plain_one(spark, docs, rows, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WINDOWS", limit)
    monkeypatch.setattr(decontamination, "STRETCH", 50)
    items = [(10, PASSAGE), (9, PASSAGE), (2, "Über"), (3, ""), (4, None), (5, "555 0199 today"), (6, prose(7, 9000)[4000:4300])]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    want = plain.benchmark_overlap(rows, items)
    got = decontamination.mark_contaminated(docs, benchmark).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in got} == want
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {i for i, w in want.items() if not w[1]}


def test_strict_personal_data_is_always_found(docs, rows):
    found = personal_data.find_personal_data(docs).collect()
    for i, text in rows:
        strict = [(r["kind"], r["start"], r["end"]) for r in found if r["id"] == i and r["base"]]
        assert sorted(strict) == sorted(plain.strict_personal_data(text)), text


def test_added_spans_are_personal_data_and_nothing_else_is(spark):
    # Made-up contacts among numbers that look a little like cards, phones or addresses.
    rng = random.Random(8)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    texts, want = [], []
    for i in range(400):
        local = f"({rng.randint(200, 999)}) 555-{digits(4)}" if i % 4 == 0 else None
        hidden = f"{prose(i, 1)}.{digits(2)} (at) example (dot) com" if i % 4 == 1 else None
        plain_ones = [f"+49 {rng.randint(200, 999)} 555-{digits(4)}", f"a{i}@example.org", f"8.8.{i % 250}.4"][i % 3]
        noise = [f"{digits(4)}-{digits(2)}-{digits(2)}", digits(rng.choice([5, 8, 12])), f"{digits(2)}.{digits(2)}", f"1.{digits(3)}.999.1"]
        pieces = [prose(i, 5), plain_ones, prose(i + 1, 3), *rng.sample(noise, 2), "call or write to", local or hidden or "nobody", prose(i + 2, 3)]
        texts.append((i, " ; ".join(pieces)))
        want.append({("phone", local), ("email", hidden)} - {("phone", None), ("email", None)})
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    spans = personal_data.find_personal_data(docs).collect()
    added = {i: {(r["kind"], texts[i][1][r["start"] : r["end"]]) for r in spans if r["id"] == i and not r["base"]} for i, _ in texts}
    assert added == dict(enumerate(want))
    for i, text in texts:
        assert sorted((r["kind"], r["start"], r["end"]) for r in spans if r["id"] == i and r["base"]) == sorted(plain.strict_personal_data(text))


def test_labelers_that_agree_are_trusted():
    truth = personal_data.estimate_reliability([((1, 1, 1), 50), ((0, 0, 1), 40), ((0, 0, 0), 40), ((1, 1, 0), 30)])
    assert truth[1, 1, 0] > 0.9 and truth[0, 0, 1] < 0.1


def test_archive_gives_every_record_back(spark, tmp_path):
    body = "<p>" + "ä" * 60
    pages = [(3, "http://a/\r\nX: y", body), (1, None, body), (2, "http://b", None), (4, "http://c", "short"), (5, "http://d", "short")]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), str(tmp_path / "archive"))
    got = {int(r["record_id"]): r for r in web_archive.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", "1"), 4: ("response", None), 5: ("response", None),
    }
    for i, _, html in pages:
        data = (html or "").encode()
        assert bytes(got[i]["payload"]) == data and got[i]["payload_digest"] == plain.sha(data)
        head, _, block = bytes(got[i]["record"]).partition(b"\r\n\r\n")
        assert b"\r\nX: y" not in head
        size = next(int(line.split(b": ")[1]) for line in head.split(b"\r\n") if line.startswith(b"Content-Length"))
        assert block[size:] == b"\r\n\r\n" and block[:size].endswith(b"" if i == 3 else data)
    assert spark.read.parquet(str(tmp_path / "archive" / "payloads")).count() == 3


def test_archive_addresses_may_hold_header_text(spark, tmp_path):
    # Made-up addresses with characters that some readers take for line ends.
    breaks = ["\u2028", "\u2029", "\u0085", "\x0b", "\x0c"]
    field = "WARC-Refers-To: <urn:capture:77>", "WARC-Payload-Digest: sha256:00", "WARC-Record-ID: <urn:capture:9>", "WARC-Type: revisit"
    pages = [(i, f"http://a/{b}{f}{b}x", f"page {i}") for i, (b, f) in enumerate((b, f) for b in breaks for f in field)]
    web_archive.write_archive(spark.createDataFrame(pages, "page_id int, url string, html string"), str(tmp_path / "archive"))
    got = web_archive.read_archive(spark, str(tmp_path / "archive")).collect()
    assert sorted((int(r["record_id"]), r["url"], bytes(r["payload"]).decode()) for r in got) == pages
    assert all((r["record_type"], r["refers_to"], r["payload_digest"]) == ("response", None, plain.sha(r["payload"])) for r in got)


def test_similar_documents_equal_all_pairs_compared(spark):
    texts = [prose(i, 200) for i in range(6)]
    texts += [t.rsplit(" ", k)[0] for t in texts for k in (4, 30)] + ["", None, texts[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    signed = {r["doc_id"]: frozenset(r["signatures"]) for r in spot_signatures.with_signatures(docs).collect()}
    pairs, members = spot_signatures.similar_documents(docs, 0.8)
    first = {}
    for i in sorted(signed):
        first.setdefault(signed[i], i)
    assert {r["doc_id"]: r["representative"] for r in members.collect()} == {i: first[s] for i, s in signed.items()}
    want = {(a, b) for a in first.values() for b in first.values() if a < b and plain.jaccard(signed[a], signed[b]) >= 0.8}
    assert {(r["a"], r["b"]) for r in pairs.collect()} == want and len(want) >= 6


def test_spot_signatures_equal_the_plain_ones(docs, rows):
    got = {r["doc_id"]: r["signatures"] for r in spot_signatures.with_signatures(docs).collect()}
    for i, text in rows:
        assert got[i] == sorted(plain.spot_signatures(text, spot_signatures.ANCHORS))


def test_texts_without_very_common_words_stay_alike_when_edited(spark):
    words = [f"слово{i}" for i in range(40)]
    texts = [words, words[:20] + ["новое"] + words[21:], words[:20] + [f"item{i}" for i in range(20)]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id int, text string")
    whole, changed, half = [frozenset(r["signatures"]) for r in spot_signatures.with_signatures(docs).orderBy("doc_id").collect()]
    assert plain.jaccard(whole, changed) > 0.8 and plain.jaccard(whole, half) > 0.3


def test_toxicity_recognises_new_forms_of_an_insult(monkeypatch):
    rng = random.Random(1)
    make = lambda i, bad: prose(i, 60) + (" grumpf" + rng.choice(["el", "ig", "ov", "ast", "une", "or"]) if bad else "") + " " + prose(i + 5000, 20)
    model = toxicity.train([(make(i, i % 3 == 0), int(i % 3 == 0)) for i in range(600)])
    scored = [(model.score(prose(9000 + i, 80) + (" grumpfulus" if i % 2 else "")), i % 2) for i in range(100)]
    assert sum((s >= 0.7) == bool(y) for s, y in scored) >= 95
    assert 0 <= model.score("") <= 1
    for text in (prose(1, 7), prose(2, 49), prose(3, 50), prose(4, 51), prose(5, 230) + " grumpfel"):
        want = plain.toxicity_activation(toxicity.WORD.findall(text), model, toxicity.word_buckets)
        for block in (50, 20_000):  # long texts are read in blocks, which must not show
            monkeypatch.setattr(toxicity, "BLOCK", block)
            assert model.activation(text)[0] == pytest.approx(want, abs=1e-3)


def test_toxicity_looks_up_the_new_words_of_a_text_together(monkeypatch):
    asked, hashed_words = [], toxicity.hashed_words
    model = toxicity.ToxicityModel()
    texts = ["Élan²_vital, élan 5x", "слово élan", "VITAL x İ", "слово"]
    words = [toxicity.WORD.findall(t.lower()) for t in texts]
    assert [toxicity.text_words(t) for t in texts] == words
    want = [plain.toxicity_activation(w, model, toxicity.word_buckets) for w in words]
    monkeypatch.setattr(toxicity, "hashed_words", lambda new: asked.append(new) or hashed_words(new))
    assert [model.activation(t)[0] for t in texts] == pytest.approx(want, abs=1e-3)
    assert asked == [["élan²", "vital", "élan", "x", ""], ["слово"], [w for w in words[2] if w not in ("vital", "x")]]
    assert model.activation("") == model.activation("_ 5") == (model.bias, 0)
    monkeypatch.setattr(toxicity, "STORED_WORDS", 3)
    assert [model.activation(t)[0] for t in texts] == pytest.approx(want, abs=1e-3)


def test_few_texts_without_a_label_are_moved_to_find_the_labelled_ones(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    docs = docs.union(spark.createDataFrame([(None, "no id"), (7, "a repeated id"), (14, None)], "doc_id long, text string"))
    labels = spark.range(0, 7000, 7).selectExpr("id AS doc_id", "CASE WHEN id % 5 < 2 THEN id % 5 END AS toxic")
    known = labels.where("toxic IS NOT NULL").selectExpr("doc_id AS key")
    likely = {r["doc_id"] for r in with_likely_ids(docs, docs["doc_id"], known, known.count()).collect()}
    wanted = {i for i in range(0, 7000, 7) if i % 5 < 2}
    assert wanted <= likely and len(likely - wanted) < 4000
    found = labelled_texts(docs, labels, "toxic", 100, 8)
    assert sorted((r["text"], r["label"]) for r in found.collect()) == sorted((f"text {i}" if i != 7 else "a repeated id", i % 5) for i in wanted)


def test_toxicity_is_learned_from_every_labelled_text(spark, tmp_path):
    # The insults are made up for the test, and each toxic text is as long as a book chapter.
    text = lambda i: prose(i, 60) if i % 4 else f"{prose(i, 2000)} grumpf{i % 7} {prose(i + 5000, 3000)}"
    spark.createDataFrame([(i, text(i)) for i in range(400)], "doc_id int, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    held_out = toxicity_scores(spark, str(tmp_path)).where("held_out").collect()
    assert len(held_out) > 100 and sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held_out) >= 0.95 * len(held_out)


def test_thresholds_weigh_every_text():
    assert toxicity.best_threshold([(1.0, 0, 5), (2.0, 1, 1), (2.0, 0, 1), (4.0, 1, 30)]) == 3.0
    assert toxicity.best_threshold([(1.0, 0, 5), (2.0, 1, 9), (2.0, 0, 1), (4.0, 1, 30)]) == 1.5


def test_quality_tells_junk_from_prose():
    junk = lambda i: "$$$ | ".join(prose(i, 60).split())
    model = quality.train([(prose(i, 80), 1) if i % 3 else (junk(i), 0) for i in range(300)])
    assert sum((model.score(prose(7000 + i, 80)) >= 0.5) + (model.score(junk(8000 + i)) < 0.5) for i in range(50)) >= 95
    assert 0 <= model.score("") <= 1


def test_class_model_counts_exactly_and_beats_single_words(spark):
    import math

    # Two made-up languages that never mix within a text.
    vocabulary = [[f"{a}{b}{end}" for a in "bdfgk" for b in "aeiou"] for end in ("ta", "xx")]
    rng = random.Random(2)
    texts = [" ".join(rng.choices(vocabulary[i % 2], k=40)) for i in range(120)]
    docs = spark.createDataFrame([*enumerate(texts), (500, None), (501, "Bata unknown")], "doc_id int, text string")
    model = class_model.train(docs.where("doc_id < 100").selectExpr("cast(text as binary) text"), classes=4)
    counts = Counter(w for t in texts[:100] for w in [*t.split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.words) == (total, distinct)
    class_of = {w: int(model.class_of[model.vocabulary[w.encode()]]) for w in counts}
    steps = plain.class_steps([[*t.split(), "\n"] for t in texts[:100]], class_of, 4)
    for r in class_model.score(docs, model).collect():
        words = [*dict([*enumerate(texts), (500, ""), (501, "bata unknown")])[r["doc_id"]].split(), "\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (r["n_tokens"], r["n_known"]) == (len(words), sum(counts[w] > 0 for w in words))
        assert r["base_score"] == pytest.approx(base)
        if r["doc_id"] != 501:
            before = [0, *[class_of[w] for w in words[:-1]]]
            want = sum(math.log10(counts[w] + 0.1) + steps[c][class_of[w]] for c, w in zip(before, words))
            assert r["score"] == pytest.approx(want)
        if 100 <= r["doc_id"] < 120:
            assert r["score"] > base + 5


def test_every_frequent_word_gets_the_class_of_its_neighbours(spark):
    # Two made-up languages of 500 words each that share all endings and never mix within a text.
    vocabulary = [[f"{start}{i}ta" for i in range(500)] for start in "bd"]
    rng = random.Random(3)
    texts = [(" ".join(rng.choices(vocabulary[i % 2], k=100)),) for i in range(400)]
    model = class_model.train(spark.createDataFrame(texts, "text string").selectExpr("cast(text as binary) text"), classes=5)
    classes = [Counter(int(model.class_of[model.vocabulary[w.encode()]]) for w in words) for words in vocabulary]
    assert sum(min(classes[0][c], classes[1][c]) for c in range(5)) <= 10


def test_samples_are_bounded_and_skip_missing_values(spark):
    docs = spark.createDataFrame([(i, None if i == 3 else "x" * i) for i in range(40)], "doc_id int, text string")
    labels = spark.createDataFrame([(i, None if i == 4 else i % 2) for i in range(40)], "doc_id int, label int")
    sample = labelled_sample(docs, labels, "label", per_class=8, max_chars=30)
    assert 8 <= len(sample) <= 16 and all(len(t) <= 30 and len(t) % 2 == y for t, y in sample)


def test_a_repeated_id_is_sampled_once(spark):
    docs = spark.createDataFrame([(1, "copied")] * 50 + [(i, "own") for i in range(2, 9)], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 1)] * 50 + [(i, i % 2) for i in range(2, 9)], "doc_id int, label int")
    sample = labelled_sample(docs, labels, "label", per_class=5)
    assert sorted(sample) == [("copied", 1)] + [("own", 0)] * 4 + [("own", 1)] * 3


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    results = [
        line_dedup.drop_repeated_lines(docs),
        simhash.near_duplicate_groups(docs),
        packing.pack_documents(docs, TOKENIZER),
        decontamination.mark_contaminated(docs, items),
        personal_data.find_personal_data(docs),
        spot_signatures.with_signatures(docs),
        spot_signatures.similar_documents(docs)[0],
        class_model.score(docs, class_model.train(docs.selectExpr("cast(text as binary) text"))),
        docs.select(toxicity.toxicity(docs["text"], toxicity.train([]))),
        docs.select(quality.quality(docs["text"], quality.train([]))),
    ]
    web_archive.write_archive(spark.createDataFrame([], "page_id int, url string, html string"), str(tmp_path / "archive"))
    assert [r.count() for r in [*results, web_archive.read_archive(spark, str(tmp_path / "archive"))]] == [0] * 11
