import corpus_pipeline
from tablewright.scratch import stage
from tests.comparison import rows
from tests.llm.samples import random_junk, random_prose


def test_each_stage_removes_only_its_target_documents(spark, frame, draw, tmp_path):
    clean_texts = [random_prose(draw, 3, 90) for _ in range(20)]
    benchmark_text = random_prose(draw, 1, 40)
    unique_lines = random_prose(draw)
    dirty_texts = {
        20: random_junk(draw),
        21: clean_texts[0],
        22: f"{clean_texts[1]}\n{unique_lines}",
        23: clean_texts[2].replace(".", " too."),
        24: f"{random_prose(draw)} {benchmark_text}",
    }
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs_df = frame(
        schema,
        [
            (doc_id, text, "en", None, len(text))
            for doc_id, text in [*enumerate(clean_texts), *dirty_texts.items()]
        ],
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    frame("item_id bigint, text string", [(1, benchmark_text)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    for (_, transform), remaining_ids in zip(
        corpus_pipeline.STAGES, [[21, 22, 23, 24], [22, 23, 24], [22, 24], [22]]
    ):
        docs_df = stage(transform(spark, docs_df, str(tmp_path))).frame
        assert [doc_id for (doc_id,) in rows(docs_df, "doc_id")] == [
            *range(20),
            *remaining_ids,
        ]
    assert rows(docs_df) == [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in [*enumerate(clean_texts), (22, unique_lines)]
    ]
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == rows(
        corpus_pipeline.pack_sequences(spark, docs_df, "")
    )
