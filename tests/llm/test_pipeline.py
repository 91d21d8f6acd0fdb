"""Per-stage and end-to-end tests for the corpus pipeline. All texts and personal data are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from nearcell.llm.scratch import store
from tests.comparing import assert_rows
from tests.llm.corpus import generate_words, table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEST_CARD_NUMBER = "4111 1111 1111 1111"


def test_each_stage_processes_previous_stage_output(
    spark, tmp_path, configure, monkeypatch
):
    intro, shared_passage, unique_text, long_text = (
        " ".join(generate_words(seed, 200)) for seed in range(4)
    )
    texts = {
        0: f"too short {TEST_CARD_NUMBER}",
        1: f"{intro}\n{shared_passage}",
        2: f"{shared_passage}\n{unique_text} {TEST_CARD_NUMBER}",
        3: f"{intro}\n{shared_passage}",
        4: long_text,
        5: f"{long_text} and more",
        6: None,
        None: " ".join(generate_words(9, 5000)),
    }
    documents_df = table(
        spark,
        [
            (doc_id, text, None, None, text and len(text))
            for doc_id, text in texts.items()
        ],
        SCHEMA,
    )
    documents_df = documents_df.withColumns(
        {name: F.lit("mine") for name in ("kept", "row", "deleted", "length")}
    )
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")

    stage_df, stage_outputs = documents_df, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = store(stage(spark, stage_df, str(tmp_path)))
        assert stage_df.dtypes == documents_df.dtypes
        stage_outputs.append({row.doc_id: row for row in stage_df.collect()})
    assert list(map(set, stage_outputs)) == [
        {1, 2, 3, 4, 5, None},
        {1, 2, 4, 5, None},
        *[{1, 2, 4, None}] * 2,
    ]
    final_rows = stage_outputs[-1]
    assert all(final_rows[doc_id].text == texts[doc_id] for doc_id in (1, 4, None))
    assert (
        final_rows[2].text.startswith(unique_text)
        and TEST_CARD_NUMBER not in final_rows[2].text
        and final_rows[2].n_chars == len(f"{unique_text} {TEST_CARD_NUMBER}")
    )

    # The end-to-end run must produce the same result with the shuffle joins used for a large corpus.
    monkeypatch.setattr("nearcell.llm.scratch.LOOKUP_BYTES", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert_rows(
        pieces_df, corpus_pipeline.packing(spark, stage_df, str(tmp_path)).collect()
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == set(final_rows)


def test_empty_table(spark, tmp_path):
    table(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
