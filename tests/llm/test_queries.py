"""Test the built-in queries on the sample corpus against reference implementations and held-out labels."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from barframe.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpus import split_words
from tests.llm.test_near_dedup import brute_force_dedup
from tests.llm.test_personal_data import REFERENCE_RULES, reference_spans
from tests.llm.test_quality import reference_quality_counts

pytestmark = pytest.mark.slow


def _read_column_by_doc_id(data_dir, table, column):
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return _read_column_by_doc_id(sample_dir, "documents", "text")


def test_document_shards(spark, sample_dir, texts):
    rows = queries.document_shards(spark, sample_dir).collect()
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    counts = Counter(row.shard for row in rows)
    assert (
        set(counts) == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )


def test_personal_data_spans(spark, sample_dir, texts):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = reference_spans(texts[row.doc_id])
        serialised = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[1:7] == (
            *counts,
            hashlib.sha256(serialised.encode()).hexdigest(),
            serialised,
        )


def test_near_duplicates(spark, sample_dir, texts):
    expected = [(*row[:3], row[4]) for row in brute_force_dedup(list(texts.items()))]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_exact_duplicates(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(queries.EXACT_DUPLICATES_SQL))
    assert_same_rows(queries.exact_duplicates(spark, sample_dir), expected)


def test_source_mixture(spark, sample_dir, texts):
    rows = queries.source_mixture(spark, sample_dir).collect()
    sizes = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    assert {row.doc_id: row.size for row in rows} == sizes
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) < max(
            row.size for row in source_rows
        )
        assert all(row.taken <= 3 * row.size for row in source_rows)


def test_quality_verdicts(spark, sample_dir, texts):
    rows = queries.quality_verdicts(spark, sample_dir).collect()
    assert {row[0]: row[1:7] for row in rows} == {
        i: reference_quality_counts(t) for i, t in texts.items()
    }
    labels = _read_column_by_doc_id(sample_dir, "labels", "quality")
    labelled_rows = [
        row for row in rows if not row.base_failed and row.doc_id in labels
    ]
    assert np.mean([row.kept == labels[row.doc_id] for row in labelled_rows]) > 0.98


def test_packed_pieces(spark, sample_dir, texts):
    rows = queries.packed_pieces(spark, sample_dir).collect()
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    expected = []
    for doc_id, text in texts.items():
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected.append((doc_id, start, len(piece), zlib.crc32(piece), len(ids)))
    assert sorted(row[:5] for row in rows) == sorted(expected)
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) == 1024
        and np.mean(list(sequence_lengths.values())) > 0.99 * 1024
    )


def test_toxicity_scores(spark, sample_dir):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    labels = _read_column_by_doc_id(larger_dir, "labels", "toxic")
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )


def test_document_languages(spark, sample_dir):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    labels = _read_column_by_doc_id(sample_dir, "documents", "lang")
    held_out = [r for r in rows if r.held_out]
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.97
    assert np.mean([row.lang_accepted == labels[row.doc_id] for row in held_out]) > 0.9
