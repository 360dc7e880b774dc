import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
from pyarrow import orc

from cardtide.llm import queries
from cardtide.llm.token_files import read_token_files, write_token_files
from tests.compare import assert_same_rows, rows


def test_files_store_all_token_ids_in_doc_id_order(
    spark, mixed_dir, mixed_rows, ids_of, out, many_slices
):
    actual = sorted(
        queries.token_files(spark, mixed_dir, out).collect(), key=lambda row: row.start
    )
    files = sorted(Path(out).glob("tokens/*.orc"))
    stored = [
        (row["doc_id"], row["ids"])
        for file in files
        for row in orc.read_table(file).to_pylist()
    ]
    assert len(files) > 3
    assert_same_rows(
        stored, [(doc_id, [*ids_of(text), 1]) for doc_id, text in mixed_rows]
    )
    assert [doc_id for doc_id, _ in stored] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in stored[2:]),
    ]

    offsets = accumulate((len(ids) for _, ids in stored), initial=0)
    assert list(map(tuple, actual)) == [
        (doc_id, offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for (doc_id, ids), offset in zip(stored, offsets)
    ]


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory) -> str:
    """Write one multi-stripe ORC file with the even doc IDs below 40,000 and return the output directory."""
    out_dir = str(tmp_path_factory.mktemp("striped"))
    docs = spark.range(0, 40_000, 2).selectExpr(
        "id AS doc_id", "string(xxhash64(id)) AS text"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    docs.write.parquet(f"{out_dir}/source")
    write_token_files(
        session.read.parquet(f"{out_dir}/source"),
        out_dir,
        end_id=7,
        stripe_bytes=32_000,
    )
    return out_dir


def test_stripes_have_run_length_encoding_row_indexes_and_bloom_filters(spark, striped):
    (file,) = Path(striped).glob("tokens/*.orc")
    apache = spark._jvm.org.apache
    hadoop_conf = spark._jsc.hadoopConfiguration()
    options = apache.orc.OrcFile.readerOptions(hadoop_conf)
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(file)), options)
    record_reader = reader.rows()
    schema = reader.getSchema()
    doc_id_col = schema.findSubtype("doc_id").getId()
    token_col = schema.getMaximumId()
    assert len(reader.getStripes()) > 1
    footer = record_reader.readStripeFooter(reader.getStripes()[0])
    assert footer.getColumns(token_col).getKind().name() == "DIRECT_V2"
    stream_kinds = {
        stream.getKind().name()
        for stream in footer.getStreamsList()
        if stream.getColumn() == doc_id_col
    }
    assert {"ROW_INDEX", "BLOOM_FILTER_UTF8"} <= stream_kinds


def test_multi_stripe_file_is_read_by_multiple_tasks(spark, striped, configure):
    configure({"spark.sql.files.maxPartitionBytes": "30000"})
    counts_df = (
        read_token_files(spark, striped)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    partition_sizes = [size for _, size in rows(counts_df)]
    assert len(partition_sizes) > 1 and sum(partition_sizes) == 20_000


@pytest.mark.parametrize(
    ("doc_id", "hits", "most_read"), [(20_000, 1, 1000), (20_001, 0, 0)]
)
def test_point_lookup_scans_one_row_group_or_none_if_id_is_missing(
    spark, striped, configure, doc_id, hits, most_read
):
    configure({"spark.sql.adaptive.enabled": "false"})
    lookup_df = read_token_files(spark, striped).filter(f"doc_id = {doc_id}")
    assert len(lookup_df.collect()) == hits
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        "orc" in scan.nodeName()
        and scan.metrics().apply("numOutputRows").value() <= most_read
    )


def test_empty_input_returns_no_rows(spark, no_documents_dir):
    assert rows(queries.token_files(spark, no_documents_dir)) == []
