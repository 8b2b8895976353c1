"""Test the corpus pipeline on the sample corpus with injected synthetic cases, and on an empty corpus."""

import corpus_pipeline
from carrel.sources.parquet import read_parquet
from tests.llm.corpora import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    random_words,
    read_stored_rows,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows, write_tables


def test_each_stage_drops_only_expected_documents(spark, sample_dir, tmp_path):
    clean_text = " ".join(random_words("clean", 400))
    long_text = " ".join(random_words("other", 50_000))
    injected_texts = {
        -9: clean_text,
        -8: clean_text.upper(),
        -7: clean_text + " and a few more words",
        -6: " ".join(random_words("toxic", 200))
        + " idiot moron scum stupid worthless pathetic loser",
        -5: " ".join(random_words("leak", 200))
        + " "
        + read_stored_rows(sample_dir, "benchmark")[0]["text"],
        -4: None,
        -3: "",
        -2: long_text,
    }
    rows = [
        {"doc_id": n, "text": text}
        for n, text in [
            *injected_texts.items(),
            (-2, long_text),
            (None, "No id, but clean."),
        ]
    ]
    tables = {
        table: read_stored_rows(sample_dir, table.name) for table in (LABELS, BENCHMARK)
    }
    raw_dir = write_tables(
        tmp_path / "plain",
        {DOCUMENTS: read_stored_rows(sample_dir, "documents") + rows},
    )
    data_dir = write_tables(tmp_path / "data", tables)
    output_dir = str(tmp_path / "stages")
    docs_df = with_clashing_columns(read_parquet(spark, raw_dir, "documents"))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")

    tokens_df = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dfs = {
        name: read_parquet(spark, output_dir, name)
        for name, _ in corpus_pipeline.STAGES
    }
    is_injected = "doc_id < 0 OR doc_id IS NULL"
    assert {
        name: [n for (n,) in collect_sorted_rows(df.where(is_injected), "doc_id")]
        for name, df in stage_dfs.items()
    } == {
        "toxicity": [None, -9, -8, -7, -5, -4, -3, -2, -2],
        "exact_dedup": [None, -9, -7, -5, -4, -2],
        "near_dedup": [None, -9, -5, -4, -2],
        "decontamination": [None, -9, -4, -2],
        "sentencepiece": [None, -9, -4, -2],
    }
    assert (
        stage_dfs["decontamination"].columns == docs_df.columns
        and stage_dfs["decontamination"].exceptAll(docs_df).isEmpty()
    )
    assert (
        tokens_df.where("round_trip").count()
        == stage_dfs["decontamination"].count()
        > 0.7 * docs_df.count()
    )


def test_empty_corpus_produces_no_tokens(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
