"""Test that the pipeline removes exactly the bad data injected into a synthetic corpus."""

from __future__ import annotations

import random

import pytest

from corpus_pipeline import STAGES, run_pipeline
from tests.llm.corpus import random_words, substitute_words
from tests.support import make_df
from tillhouse.llm.queries import read_table
from tillhouse.session import materialize

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, keep string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture
def write_corpus(spark, tmp_path):
    def write(**tables: list) -> str:
        for name, schema in TABLE_SCHEMAS.items():
            make_df(spark, tables.get(name, []), schema).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write


def test_each_stage_applies_expected_changes(spark, write_corpus):
    rng = random.Random(8)
    vocabulary = random_words(rng, 80)
    docs = [rng.choices(vocabulary, k=90) for _ in range(150)]
    toxic_ids = set(range(100, 150))
    for doc_id in toxic_ids:
        docs[doc_id].append("grumpish")
    passage = rng.choices(vocabulary, k=20)
    docs[1], docs[2] = docs[0], substitute_words(rng, docs[0], 1)
    docs[3] += substitute_words(rng, passage, 2)
    # Dummy password, not a real credential.
    docs[4].append("password=hunter22")
    texts = [*map(" ".join, docs), None, ""]
    folder = write_corpus(
        documents=[
            (n, text, None, f"src{n % 3}", None, "extra")
            for n, text in enumerate(texts)
        ],
        labels=[(n, 1, int(n in toxic_ids)) for n in range(10, 140)]
        + [(5, None, None)],
        benchmark=[(1, " ".join(passage))],
    )

    df, removed_ids = read_table(spark, folder, "documents"), []
    for _, stage in STAGES[:-1]:
        output_df = materialize(stage(spark, df, folder))
        assert output_df.dtypes == df.dtypes
        removed_ids.append(
            {row.doc_id for row in df.join(output_df, "doc_id", "left_anti").collect()}
        )
        df = output_df
    assert removed_ids == [toxic_ids, {1, 2}, {3}, set()]
    (redacted,) = (row for row in df.collect() if row.text != texts[row.doc_id])
    assert (redacted.doc_id, redacted.text[-10:], redacted.keep) == (
        4,
        "[REDACTED]",
        "extra",
    )
    assert redacted.n_chars == len(redacted.text)

    tokens_by_domain = dict(
        STAGES[-1][1](spark, df, folder).groupBy("domain").sum("n_tokens").collect()
    )
    assert tokens_by_domain["web"] > 1.7 * tokens_by_domain["books"] > 0


def test_empty_corpus_produces_empty_mixture(spark, write_corpus):
    assert run_pipeline(spark, write_corpus()).isEmpty()
