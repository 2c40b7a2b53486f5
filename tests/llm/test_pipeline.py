"""The corpus pipeline over made-up documents in which every stage has something to do."""

import corpus_pipeline
from tests.llm.test_operators import PASSAGE, prose


def test_an_empty_table_without_other_columns_passes_every_stage(spark, tmp_path):
    for name, schema in (("labels", "doc_id long, toxic int"), ("benchmark", "item_id long, text string"), ("documents", "doc_id long, text string")):
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_every_stage_takes_effect(spark, tmp_path):
    notice = "A notice that several documents carry."
    docs = [(i, prose(i, 80) + (" grumpf" if i % 3 == 0 else ""), "en", "a", 1) for i in range(300)]
    long = prose(1000, 600)
    docs += [(i, text, None, None, None) for i, text in enumerate([notice + "\n" + long, notice + "\n" + prose(1001, 300), long, prose(1002) + " " + PASSAGE, None], 1000)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, PASSAGE)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    frame, seen = spark.read.parquet(str(tmp_path / "documents.parquet")), {}
    for name, stage in corpus_pipeline.STAGES:
        out = str(tmp_path / "stages" / name)
        stage(spark, frame, str(tmp_path)).write.parquet(out)
        frame = spark.read.parquet(out)
        seen[name] = {r["doc_id"]: r for r in frame.collect()}
    kept = {name: set(found) for name, found in seen.items()}
    assert sum(i % 3 == 0 for i in kept["toxicity"] if i < 300) <= 5 and len(kept["toxicity"]) >= 195
    assert kept["line_dedup"] == kept["toxicity"]
    assert seen["line_dedup"][1000]["text"].startswith(notice) and notice not in seen["line_dedup"][1001]["text"]
    assert seen["line_dedup"][1002]["text"] == "" and seen["line_dedup"][1002]["n_chars"] == 0
    assert 1003 in kept["near_dedup"] and 1003 not in kept["decontamination"]
    assert kept["packing"] == kept["decontamination"]
