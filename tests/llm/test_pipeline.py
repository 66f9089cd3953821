"""Test the corpus pipeline on synthetic documents designed to exercise each stage."""

from collections import Counter

import corpus_pipeline
from gridweather.llm.frames import materialise
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    table,
    with_clashing_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_processes_previous_stage_output(spark):
    texts = {i: generate_text(200, i) for i in range(40)}
    texts |= {
        40: None,
        41: generate_text(200, 41).replace(" ", "### "),
        42: texts[1],
        43: f"{generate_text(204, 43)}\n{texts[2]}",
        44: replace_random_words(texts[3], 1, 44),
    }
    rows = [
        (i, text, "en", "ab"[i % 2], text and len(text)) for i, text in texts.items()
    ]
    docs_df = with_clashing_columns(table(spark, rows, SCHEMA))
    results = []

    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        docs_df = materialise(stage(spark, docs_df, "unused"))
        results.append(docs_df.collect())

    filtered, substring_deduped, fuzzy_deduped, mixed, pieces = results
    for result in results[:-1]:
        assert all(row.__fields__ == corpus_pipeline.COLUMNS for row in result)
        assert all(row.n_chars == len(row.text) for row in result)
    assert {row.doc_id for row in filtered} == set(texts) - {40, 41}
    assert {row.doc_id for row in substring_deduped} == set(texts) - {40, 41, 42}
    assert [
        row.doc_id for row in substring_deduped if row.text != texts[row.doc_id]
    ] == [43]
    assert {row.doc_id for row in fuzzy_deduped} == set(texts) - {40, 41, 42, 44}
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in result)
        for result in (fuzzy_deduped, mixed)
    )
    assert abs(words_after - 1.5 * words_before) <= 1
    assert Counter(p.doc_id for p in pieces if p.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_corpus_without_valid_documents_returns_empty_result(spark, tmp_path):
    invalid_df = table(
        spark, [(1, None, None, None, None), (2, "", "en", "a", 0)], SCHEMA
    )
    invalid_df.write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
