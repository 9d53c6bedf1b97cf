"""Check the query plan properties corpus jobs rely on at scale, including intermediate writes."""

from __future__ import annotations

import pickle
import re
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql import DataFrameWriter

from pawtally.llm import queries
from pawtally.llm.manifest import build_manifest
from pawtally.llm.whitening import fit_whitening, whiten


def conversation_digests(spark, data_dir):
    return queries.compute_conversation_digests(
        queries.read_corpus_table(spark, data_dir, "conversations")
    )


def document_manifest(spark, data_dir):
    return build_manifest(queries.read_corpus_table(spark, data_dir))


def whitened_embeddings(spark, data_dir):
    vectors_df = queries.read_corpus_table(spark, data_dir, "embeddings")
    return whiten(vectors_df, fit_whitening(vectors_df, components=48))


@pytest.fixture
def plans_of(spark, sample_dir, monkeypatch):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        captured_dfs.append(writer._df)
        original_write(writer, *args)

    def collect_plans(job) -> str:
        captured_dfs.append(job(spark, str(Path(sample_dir).with_name("sf0.001"))))
        return "".join(
            df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    return collect_plans


@pytest.mark.parametrize(
    "job",
    [
        queries.document_quality,
        queries.document_licenses,
        queries.document_shards,
        queries.source_mix,
        conversation_digests,
    ],
)
def test_jobs_run_in_jvm_and_scan_text_once(plans_of, job):
    plans = plans_of(job)
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)
    assert len(re.findall(r"ReadSchema: struct<[^>]*text:", plans)) == 1


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (queries.document_licenses, 0),
        (queries.document_shards, 1),
        (queries.packed_documents, 1),
    ],
)
def test_texts_are_shuffled_at_most_once(plans_of, job, shuffles):
    assert plans_of(job).count("Exchange") == shuffles


class IsolatedWorker(pickle.Unpickler):
    """Unpickler that simulates an executor without this library or any broadcast variables."""

    def find_class(self, module, name):
        assert not module.startswith("pawtally"), f"tasks would import {module}.{name}"
        return int if module.endswith("broadcast") else super().find_class(module, name)


@pytest.mark.parametrize(
    "job",
    [
        queries.packed_documents,
        queries.embedding_neighbours,
        queries.near_duplicate_documents,
        queries.document_likelihoods,
        queries.deduplicated_passages,
        queries.similar_documents,
        document_manifest,
        whitened_embeddings,
    ],
)
def test_udfs_are_vectorized_and_deserialize_without_library(
    plans_of, monkeypatch, job
):
    serialized_commands = []
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_capture(serializer, command):
        serialized_commands.append(original_dumps(serializer, command))
        return serialized_commands[-1]

    monkeypatch.setattr(CloudPickleSerializer, "dumps", serialize_and_capture)
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop", plans_of(job))
    assert [IsolatedWorker(BytesIO(command)).load() for command in serialized_commands]
