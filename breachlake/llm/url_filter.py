"""Allow or block URLs by host and path, using rule tables with many millions of rows.

Spark hash-partitions the rules into files by their 64-bit xxhash digests. Each file is sorted by digest and stores the
full rule alongside it. Every executor downloads the files to local disk once. Its workers memory-map them, so they
share one copy and load only the pages they access. Batches of URLs are looked up by vectorised binary search, with
each key probing a single file. Every hit is verified against the stored string, so hash collisions can't change a
verdict. The URLs are never shuffled.
"""

from __future__ import annotations

import math
import os
import string
from collections.abc import Iterable
from functools import lru_cache
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from breachlake.functions.columns import explode_to_rows
from breachlake.llm.arrays import (
    RaggedArray,
    as_numpy,
    as_pylist,
    concat_ranges,
    combine_chunks,
)
from breachlake.llm.tasks import prepare_workers, with_computed_columns
from breachlake.operators.frames import create_literal_table
from breachlake.session import create_scratch_dir
from breachlake.sources.files import list_dir

Verdict = Literal["allow", "block"]

# Target number of rules per index file. Each file is sorted by a single task.
RULES_PER_FILE = 250_000

# Must match the seed of Spark's ``xxhash64``, so workers look up a key in the file Spark partitioned it into.
_SEED = 42

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ENTRY_SCHEMA = pa.schema(
    {"entry": pa.string(), "verdict": pa.string(), "path_lengths": pa.list_(pa.int32())}
)


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Verdict
    host: str
    path: str = ""


def create_rule_table(spark: SparkSession, rules: Iterable[UrlRule]) -> DataFrame:
    """Create a DataFrame for ``with_url_verdicts`` from a small set of rules defined in code."""
    return create_literal_table(
        spark, rules, "verdict string, host string, path string"
    )


def with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: Verdict = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the longest matching ``rule``, and its ``verdict``.

    The host runs from the first '://' to a '/', '?' or '#', with A-Z lowercased, and the path from there to a '?'
    or '#'. Both are empty if the URL is null or has no '://'. If no rule matches, ``rule`` is null and the verdict
    is ``default``. Ties in rule length go to the longer host, and 'block' takes precedence for a rule listed with
    both verdicts. Rows are evaluated independently, and existing columns with the same names are replaced.

    ``rules`` must have the ``UrlRule`` columns and may have others. A null path is treated as empty, rows with a null
    verdict or host are ignored, and any other malformed rule raises ``ValueError``.
    """
    index_args = _distribute_index(_normalise_rules(rules))

    def compute_verdicts(hosts: pa.Array, paths: pa.Array) -> dict[str, pa.Array]:
        matches = _load_index(*index_args).longest_rules(hosts, paths)
        return {
            "rule": combine_chunks(matches["entry"]),
            "verdict": combine_chunks(matches["verdict"]).fill_null(default),
        }

    parsed_df = pages.withColumns(
        {"host": _lowercase_ascii(_extract_url_part(1)), "path": _extract_url_part(2)}
    )
    return with_computed_columns(
        parsed_df, compute_verdicts, "rule string, verdict string", "host", "path"
    )


def build_index_entries(rules: DataFrame) -> DataFrame:
    """Build one ``entry`` per rule and per host that has rules. ``verdict`` is null for entries that aren't rules.

    Host entries list the ``path_lengths`` of their rules in bytes, so lookups only probe prefixes of those lengths.
    """
    exploded_entries = explode_to_rows(
        entry=[concat("host", "path"), col("host")],
        verdict=[col("verdict"), None],
        path_length=[None, octet_length("path")],
    )
    # 'block' sorts after 'allow', so max() gives it precedence.
    agg_exprs = F.max("verdict").alias("verdict"), collect_set("path_length").alias(
        "path_lengths"
    )
    return rules.select(exploded_entries).groupBy("entry").agg(*agg_exprs)


def serialize_index(entries: pa.Table) -> bytes:
    """Serialize the entries as a single-batch Arrow IPC stream, sorted by ``digest``."""
    table = (
        entries.select(_ENTRY_SCHEMA.names)
        .cast(_ENTRY_SCHEMA)
        .append_column("digest", pa.array(digests(entries["entry"])))
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table.sort_by("digest").combine_chunks())
    return sink.getvalue().to_pybytes()


def digests(strings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    hashes = (
        xxh64_intdigest(data, _SEED) for data in as_pylist(strings.cast(pa.binary()))
    )
    return np.fromiter(hashes, np.uint64, len(strings)).view(np.int64)


class RuleIndex:
    """A memory-mapped index over files from ``serialize_index``, partitioned by digest modulo ``num_files``."""

    def __init__(self, paths: Iterable[str], num_files: int, longest_host: int) -> None:
        parts = [
            pa.ipc.open_stream(pa.memory_map(path)).read_next_batch()
            for path in paths
            if os.path.getsize(path)
        ]
        self._parts = {part["digest"][0].as_py() % num_files: part for part in parts}
        self._num_files = num_files
        self._longest_host = longest_host

    def find(self, keys: pa.BinaryArray) -> pa.Table:
        """Return the entries that match ``keys``, with the index of the matching key as ``probe``."""
        key_digests, matches = digests(keys), []
        partition_ids = key_digests % self._num_files
        for partition_id, part in self._parts.items():
            key_indices, stored_digests = (
                np.flatnonzero(partition_ids == partition_id),
                part["digest"].to_numpy(),
            )
            starts, ends = (
                np.searchsorted(stored_digests, key_digests[key_indices], side)
                for side in ("left", "right")
            )
            probes = pa.array(np.repeat(key_indices, ends - starts))
            hits = (
                part.select(_ENTRY_SCHEMA.names)
                .take(concat_ranges(starts, ends - starts))
                .append_column("probe", probes)
            )
            matches.append(
                hits.filter(
                    pc.equal(hits["entry"].cast(pa.binary()), keys.take(probes))
                )
            )
        return pa.Table.from_batches(
            matches, _ENTRY_SCHEMA.append(pa.field("probe", pa.int64()))
        )

    def longest_rules(self, hosts: pa.Array, paths: pa.Array) -> pa.Table:
        """Return the entry of the longest matching rule for each URL, or nulls if none matches."""
        rules = self._fitting_rules(
            RaggedArray.of_bytes(hosts), RaggedArray.of_bytes(paths)
        )
        sorted_rules = rules.take(
            np.lexsort([rules["host_bytes"], pc.utf8_length(rules["entry"])])
        )
        best_indices = np.full(len(hosts), -1)
        np.maximum.at(
            best_indices, as_numpy(sorted_rules["url"]), np.arange(len(rules))
        )
        return sorted_rules.take(pa.array(best_indices, mask=best_indices < 0))

    def _fitting_rules(self, hosts: RaggedArray, paths: RaggedArray) -> pa.Table:
        """Return the entries of all matching rules, with the URL's index as ``url`` and the rule's ``host_bytes``."""
        url_indices, domains = self._domains(hosts)
        host_entries = self.find(domains.to_binary())
        path_lengths = combine_chunks(host_entries["path_lengths"])
        candidates = as_numpy(
            host_entries["probe"].take(path_lengths.value_parent_indices())
        )
        lengths = as_numpy(path_lengths.flatten())
        in_bounds = lengths <= paths.lengths[url_indices[candidates]]
        candidates = candidates[in_bounds]
        lengths = lengths[in_bounds]
        prefixes = paths.stretches(paths.offsets[url_indices[candidates]], lengths)
        rules = self.find(
            pc.binary_join_element_wise(
                domains.to_binary().take(candidates), prefixes.to_binary(), b""
            )
        )
        matched = candidates[as_numpy(rules["probe"])]
        return rules.append_column("url", [url_indices[matched]]).append_column(
            "host_bytes", [domains.lengths[matched]]
        )

    def _domains(self, hosts: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
        """Return (URL indices, domains) for each host and its parent domains, skipping any too long to have a rule."""
        dots = np.flatnonzero(hosts.values == ord("."))
        url_indices = np.append(np.arange(len(hosts)), hosts.rows[dots])
        starts = np.append(hosts.offsets[:-1], dots + 1)
        sizes = hosts.offsets[url_indices + 1] - starts
        within_limit = sizes <= self._longest_host
        return url_indices[within_limit], hosts.stretches(
            starts[within_limit], sizes[within_limit]
        )


def _normalise_rules(rules: DataFrame) -> DataFrame:
    host = _lowercase_ascii(col("host"))
    path = coalesce("path", lit(""))
    return rules.select("verdict", host.alias("host"), path.alias("path")).dropna()


def _distribute_index(rules: DataFrame) -> tuple[tuple[str, ...], int, int]:
    """Write the index in Spark tasks and distribute it to the executors. Return the arguments for ``_load_index``."""
    spark = rules.sparkSession
    is_valid = (
        rules.verdict.isin("allow", "block")
        & rules.host.rlike(r"^[^/]+\z")
        & rules.path.rlike(r"^(/|\z)")
    )
    agg_exprs = (
        count("*"),
        zeroifnull(F.max(octet_length("host"))),
        F.min(when(~is_valid, struct("*"))),
    )
    num_rules, longest_host, malformed = rules.agg(*agg_exprs).first()
    if malformed:
        raise ValueError(f"Not a URL rule: {tuple(malformed)}")

    def serialize_partition(entries: pa.Table) -> pa.Table:
        return pa.table({"content": [serialize_index(entries)]})

    prepare_workers(spark)
    num_files = max(1, math.ceil(num_rules / RULES_PER_FILE))
    index_dir = create_scratch_dir(spark)
    entries_df = build_index_entries(rules).withColumn(
        "file", pmod(xxhash64("entry"), lit(num_files)).cast("int")
    )
    contents = (
        entries_df.repartitionById(num_files, "file")
        .groupBy("file")
        .applyInArrow(serialize_partition, "content binary")
    )
    # The text sink writes bytes unchanged, and its trailing line feed comes after the end of the Arrow stream.
    writer = contents.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.mode("append").text(index_dir, "none")
    names = tuple(
        name for name in list_dir(spark, index_dir) if name.startswith("part-")
    )
    for name in names:
        spark.sparkContext.addFile(f"{index_dir}/{name}")
    return names, num_files, longest_host


@lru_cache
def _load_index(names: tuple[str, ...], num_files: int, longest_host: int) -> RuleIndex:
    return RuleIndex(map(SparkFiles.get, names), num_files, longest_host)


def _lowercase_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH_PATTERN, group)
