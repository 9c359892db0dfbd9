"""Samples stay within their limit when one id holds much of the rows."""

from __future__ import annotations

from plantlens.llm.samples import sample_texts


def test_an_id_of_many_rows_gives_one_whole_text(spark):
    long = "word " * 3000
    rows = [(7, f"text {k} {long}", "en") for k in range(300)] + [(k, long, "de") for k in range(1000, 1600)] + [(None, "no id", "en"), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = sample_texts(docs, docs, "lang", 20).collect()
    texts = {label: [row["text"] for row in found if row["label"] == label] for label in ("de", "en")}
    assert texts["en"] == [f"text 0 {long}"] and 10 < len(texts["de"]) <= 20 and set(texts["de"]) == {long}
