import json
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from barframe.sources.scratch import materialise
from tests.llm.corpus import (
    documents,
    replace_random_words,
    random_text,
    with_conflicting_columns,
    split_words,
)

pytestmark = pytest.mark.slow


def test_each_stage_processes_output_of_previous_stage(spark):
    clean = [(i, random_text(i, 100), "en", ["a", "b", None][i % 3]) for i in range(59)]
    clean.append((None, random_text(59, 100), None, None))
    low_quality = [
        (100, None),
        (101, ""),
        (102, "spam " * 50_000),
        (103, clean[0][1].replace(" ", "$$ ")),
    ]
    duplicates = [clean[1], (110, clean[2][1].replace(" ", "\t "), "en", "a")]
    near_duplicates = [
        (120, replace_random_words(clean[3][1], 0, 1)),
        (121, clean[4][1].upper()),
    ]
    docs = documents(spark, clean + low_quality + duplicates + near_duplicates)
    docs = with_conflicting_columns(docs, "kept", "copies", "size", "length")

    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialise(stage(spark, docs, "unused"), name)
        outputs[name] = docs.collect()

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(outputs["quality_rules"]) == count_ids(
        clean + duplicates + near_duplicates
    )
    assert count_ids(outputs["exact_dedup"]) == count_ids(clean + near_duplicates)
    assert count_ids(outputs["near_dedup"]) == count_ids(clean)
    word_counts = Counter(
        row.source for row in outputs["mixing"] for _ in split_words(row.text)
    )
    assert word_counts == pytest.approx({"a": 3750, "b": 1500, None: 750}, abs=99)
    assert count_ids(row for row in outputs["packing"] if row.start == 0) == count_ids(
        outputs["mixing"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_resumes_from_first_incomplete_or_stale_stage(spark, tmp_path, monkeypatch):
    calls = []
    scratch_files = []
    output_dir = tmp_path / "out"

    def drop_nulls(spark, docs, sf_dir):
        calls.append("drop_nulls")
        scratch_df = materialise(docs, "working")
        scratch_files.extend(
            Path(urlparse(file).path) for file in scratch_df.inputFiles()
        )
        return scratch_df.filter("text IS NOT NULL")

    def double_rows(spark, docs, sf_dir):
        calls.append("double")
        should_fail = calls.count("double") == 1
        return (
            docs.filter("raise_error('stopped') IS NULL")
            if should_fail
            else docs.union(docs)
        )

    def append_documents(*rows):
        documents(spark, rows).write.mode("append").parquet(
            str(tmp_path / "documents.parquet")
        )

    def run_pipeline():
        result_df = corpus_pipeline.run(spark, str(tmp_path), str(output_dir))
        return sorted(row.doc_id for row in result_df.collect())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("drop_nulls", drop_nulls), ("double", double_rows)]
    )
    append_documents((1, "one"), (2, None))
    with pytest.raises(Exception, match="stopped"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == [1, 1]
    assert calls == ["drop_nulls", "double", "double"]

    append_documents((3, "three"))
    assert run_pipeline() == [1, 1, 3, 3]
    assert calls[3:] == ["drop_nulls", "double"]
    manifest = json.loads((output_dir / "drop_nulls.json").read_text())
    assert (manifest["input"]["rows"], manifest["rows"]) == (3, 2)
    assert scratch_files and not any(file.exists() for file in scratch_files)
