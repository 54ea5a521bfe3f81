"""The corpus pipeline over a small table."""

from __future__ import annotations

import corpus_pipeline
from tidewire.llm.tables import stored


def test_stages_keep_the_columns_and_pack_what_is_left(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tiny), name)
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.7 * counts[0]
    packed = stored(corpus_pipeline.pack_sequences(spark, docs, tiny), "packed")
    assert packed.select("doc_id").distinct().count() == counts[-1]


def test_texts_travel_once_while_repeated_passages_go(spark, monkeypatch):
    remove, carried = corpus_pipeline.remove_repeats, []
    monkeypatch.setattr(corpus_pipeline, "remove_repeats", lambda docs, carry: carried.extend(carry) or remove(docs, carry=carry))
    passage = "".join(f"passage {i}, " for i in range(9))
    texts = [None, "", "kept as it is \ufffd", passage, f"é{passage}é", passage]
    docs = spark.createDataFrame([(i, text, -1) for i, text in enumerate(texts)], "doc_id long, text string, n_chars long")
    left = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    assert {row["doc_id"]: (row["text"], row["n_chars"]) for row in left.collect()} == {
        **{i: (texts[i], -1) for i in range(4)}, 4: ("éé", 2)
    }
    assert "doc_id" in carried and "text" not in carried
