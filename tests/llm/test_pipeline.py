import numpy as np
import pytest
from pyspark.sql.functions import col, length, when
from tokenizers import Tokenizer

import corpus_pipeline
from airside import llm
from airside.cli import find_jobs, main
from airside.llm.tokens import default_vocabulary
from airside.sources.literals import create_literal_df
from airside.sources.scratch import materialize
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
    words,
)

PASSAGE = generate_text(64, seed=100)
QUESTION = generate_text(24, seed=101)
CLEAN_TEXTS = [generate_text(160, seed) for seed in range(30)]
# (input text, stage that modifies or drops it, expected output). The junk text is synthetic.
INJECTED_CASES = [
    (None, "quality", None),
    ("", "quality", None),
    *((" | ".join(words(80, 200 + n)), "quality", None) for n in range(4)),
    (CLEAN_TEXTS[0], "near_duplicates", None),
    (CLEAN_TEXTS[1] + " More.", "near_duplicates", None),
    (
        f"{PASSAGE}\n{generate_text(80, 102)}",
        "repeated_passages",
        generate_text(80, 102),
    ),
    (PASSAGE, "repeated_passages", None),
    (f"{QUESTION} {generate_text(80, 103)}", "decontamination", generate_text(80, 103)),
    (QUESTION.lower(), "decontamination", None),
]
TEXTS = [
    *CLEAN_TEXTS,
    f"{generate_text(30_000, 104)} {PASSAGE}",
    *(text for text, _, _ in INJECTED_CASES),
]


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = create_literal_df(
        spark, [(1, QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def make_corpus(spark, texts: list[str | None]):
    source = when(col("doc_id") % 2 == 0, "web")
    columns = {"source": source, "n_chars": length("text").cast("long")}
    return documents(spark, texts).withColumns(columns)


def test_each_stage_removes_only_its_target_text(spark, folder):
    input_df = with_conflicting_columns(make_corpus(spark, TEXTS))
    docs, expected = input_df.union(input_df.filter("doc_id = 5")), dict(
        enumerate(TEXTS)
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES

    for stage_name, stage in filter_stages:
        docs = materialize(stage(spark, docs, folder))
        for doc_id, (_, target_stage, expected_text) in enumerate(
            INJECTED_CASES, len(TEXTS) - len(INJECTED_CASES)
        ):
            if target_stage == stage_name:
                expected[doc_id] = expected_text
        expected = {doc_id: text for doc_id, text in expected.items() if text}
        assert docs.dtypes == input_df.dtypes
        valid_df = docs.filter(
            "n_chars = length(text) AND keep = 'mine' AND n_words = 'mine'"
        )
        assert collect_by_id(valid_df, "text") == expected, stage_name

    token_ids_by_doc = {doc_id: [] for doc_id in expected}
    for chunk in sorted(
        pack_stage(spark, docs, folder).collect(), key=lambda chunk: chunk.start
    ):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    assert token_ids_by_doc == {
        n: [*tokenizer.encode(text).ids, 2] for n, text in expected.items()
    }


def test_empty_corpus_returns_empty_result(spark, folder):
    make_corpus(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()


def test_job_runs_from_cli(spark, folder, capsys):
    make_corpus(spark, [QUESTION]).write.parquet(f"{folder}/documents.parquet")
    assert main(["benchmark_overlap", "--source", folder], find_jobs([llm])) == 0
    assert "true" in capsys.readouterr().out
