"""Extract the main text of web pages using wrappers (page templates) inferred per host from all of its pages.

Each task first pre-aggregates pages with the same shape (DOM structure). A host's shapes are then merged in a fixed
order, within groups and then across them, which spreads out skewed hosts and is independent of the partitioning.

Small wrappers are joined to each page. Large wrappers are instead replicated once per shard of the host's pages.
"""

from collections.abc import Iterator
from functools import lru_cache, reduce
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillroll.llm.batches import split_batches
from tillroll.llm.main_text import Page
from tillroll.llm.wrappers import Node, generalise
from tillroll.operators.balance import join_lookup, shuffle_partitions
from tillroll.workspace import materialize

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
)
_NUM_SHAPE_GROUPS = 64
_MAX_SHAPES_IN_MEMORY = 2_000
_MAX_WRAPPERS_IN_MEMORY = 256
_MAX_JOINED_WRAPPER_BYTES = 16 << 10
_PAGES_PER_SHARD = 100
_PARTIAL_WRAPPER_SCHEMA = pa.schema(
    {"host": pa.string(), "shape": pa.int64(), "wrapper": pa.string()}
)
_PARTIAL_WRAPPER_DDL = "host string, shape long, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` in ``url`` with its ``wrapper``, serialized for ``Node.from_json``.

    A wrapper retains every node of every template on its host, however rare, and must fit in a task's memory.
    """
    host_pages = pages.select(
        _extract_host().alias("host"), _html_bytes().alias("html")
    ).filter("host != ''")
    partial = host_pages.mapInArrow(_aggregate_by_shape, _PARTIAL_WRAPPER_DDL)
    for num_groups in (_NUM_SHAPE_GROUPS, 1):
        partitioned = partial.withColumn(
            "group", F.col("shape") % num_groups
        ).repartition("host", "group")
        partial = partitioned.sortWithinPartitions("host", "group", "shape").mapInArrow(
            _merge_group_wrappers, _PARTIAL_WRAPPER_DDL
        )
    return materialize(partial.drop("shape"))


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return one row per page: ``page_id``, ``url`` and the article ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space. Pages that are
    null, empty or have no article yield an empty string. Pages with no host, or whose host is missing from the
    ``wrappers`` of an earlier crawl, are extracted using only their own markup. Duplicate rows are preserved, ids
    are passed through as is, and other columns are ignored.
    """
    host_pages = pages.select(
        "page_id", "url", _extract_host().alias("host"), _html_bytes().alias("html")
    )
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    is_large = F.octet_length("wrapper") > _MAX_JOINED_WRAPPER_BYTES
    if wrappers.filter(is_large).isEmpty():
        return _extract_joined(join_lookup(host_pages, wrappers, "host", "left"))

    num_shards = F.least(
        F.ceil(F.count("*") / _PAGES_PER_SHARD),
        F.lit(shuffle_partitions(pages.sparkSession)),
    )
    large_wrappers = materialize(
        wrappers.filter(is_large).join(
            host_pages.groupBy("host").agg(num_shards.alias("shares")), "host"
        )
    )
    host_lookup = wrappers.filter(~is_large).unionByName(
        large_wrappers.drop("wrapper"), allowMissingColumns=True
    )
    joined = join_lookup(host_pages, materialize(host_lookup), "host", "left")
    sharded_texts = _extract_sharded(
        joined.filter("shares IS NOT NULL"), large_wrappers
    )
    return _extract_joined(joined.filter("shares IS NULL")).unionByName(sharded_texts)


def _extract_joined(pages_with_wrappers: DataFrame) -> DataFrame:
    @F.arrow_udf("string")
    def extract_text(html: pa.Array, wrappers: pa.Array) -> pa.Array:
        parse_wrapper = lru_cache(_MAX_WRAPPERS_IN_MEMORY)(
            lambda text: (text and Node.from_json(text), {})
        )
        texts = [
            _page(page).main_text(*parse_wrapper(wrapper.as_py()))
            for page, wrapper in zip(html, wrappers)
        ]
        return pa.array(texts, pa.string())

    return pages_with_wrappers.select(
        "page_id", "url", extract_text("html", "wrapper").alias("text")
    )


def _extract_sharded(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text in ``shares`` shards per host, each starting with a wrapper row whose ``html`` is null."""
    shard_id = F.pmod(F.xxhash64("page_id", "url"), F.col("shares"))
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    wrapper_rows = wrappers.select("host", all_shard_ids.alias("share"), "wrapper")
    return (
        pages.select("host", shard_id.alias("share"), "page_id", "url", "html")
        .unionByName(wrapper_rows, allowMissingColumns=True)
        .repartition(shuffle_partitions(pages.sparkSession), "host", "share")
        .sortWithinPartitions("host", "share", F.col("html").isNotNull())
        .mapInArrow(
            _extract_shard_texts,
            pages.select("page_id", "url", F.lit("").alias("text")).schema.toNullable(),
        )
    )


def _extract_shard_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    site_wrapper, indexes = None, {}
    for batch in batches:
        texts = []
        for html, wrapper in zip(batch["html"], batch["wrapper"]):
            if html.is_valid:
                texts.append(_page(html).main_text(site_wrapper, indexes))
            else:
                site_wrapper = Node.from_json(wrapper.as_py())
                indexes = {}
        pages = batch.select(["page_id", "url"]).filter(batch["html"].is_valid())
        yield pages.append_column("text", pa.array(texts, pa.string()))


def _extract_host() -> Column:
    return F.lower(
        F.regexp_extract(
            F.make_valid_utf8(F.coalesce("url", F.lit(""))), _HOST_PATTERN, 1
        )
    )


def _html_bytes() -> Column:
    return F.coalesce("html", F.lit("")).cast("binary")


def _page(html: pa.Scalar) -> Page:
    return Page(html.as_py().decode("utf-8-sig", errors="replace"))


def _aggregate_by_shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shape_wrappers: dict[tuple[str, int], Node] = {}
    for batch in split_batches(batches, "html"):
        for host, html in zip(batch["host"].to_pylist(), batch["html"]):
            wrapper = _page(html).as_evidence()
            key = host, xxh64_intdigest(wrapper.expression().encode()) >> 1
            shape_wrappers[key] = (
                generalise(shape_wrappers[key], wrapper)
                if key in shape_wrappers
                else wrapper
            )
        if len(shape_wrappers) > _MAX_SHAPES_IN_MEMORY:
            yield _flush_wrappers(shape_wrappers)
    yield _flush_wrappers(shape_wrappers)


def _merge_group_wrappers(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge sorted wrappers into one per host and group, without loading the whole group into memory."""
    rows = (
        row for batch in split_batches(batches, "wrapper") for row in batch.to_pylist()
    )
    merged: dict[tuple[str, int], Node] = {}
    for key, group_rows in groupby(rows, lambda row: (row["host"], row["group"])):
        for _, shape_rows in groupby(group_rows, lambda row: row["shape"]):
            wrapper = reduce(
                generalise, (Node.from_json(row["wrapper"]) for row in shape_rows)
            )
            merged[key] = generalise(merged[key], wrapper) if key in merged else wrapper
        if len(merged) > _MAX_WRAPPERS_IN_MEMORY:
            yield _flush_wrappers(merged)
    yield _flush_wrappers(merged)


def _flush_wrappers(wrappers: dict[tuple[str, int], Node]) -> pa.RecordBatch:
    rows = [
        {"host": host, "shape": shape, "wrapper": node.to_json()}
        for (host, shape), node in wrappers.items()
    ]
    wrappers.clear()
    return pa.RecordBatch.from_pylist(rows, _PARTIAL_WRAPPER_SCHEMA)
