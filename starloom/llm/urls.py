"""Web addresses judged by listed hosts and paths, kept in a sorted array of digests.

The entries of a list are hashed with 64-bit xxHash and sorted, together with
their full strings. Spark writes that array to shared storage in Arrow's format
and sends the files to all executors, whose Python workers map them into memory
and share the pages. An address has few substrings that can be entries. They are
hashed, found by binary search, all at once, and compared with the stored
strings, so that no collision decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.tables import read
from starloom.session import output_dir

ALLOW, BLOCK = "allow", "block"
#: Rules of the default list: verdict, host, and what the path starts with.
RULES = [
    (ALLOW, "com", "/"), (BLOCK, "example.com", "/en/"), (ALLOW, "www.example.com", "/en/"), (BLOCK, "net", "/es/"), (BLOCK, "net", "/fr/"),
]
#: Words in the names of hosts that serve adverts, gambling, pills or adult content.
HOST_WORDS = ("ad", "ads", "adult", "bet", "bets", "betting", "casino", "gambling", "pills", "poker", "porn", "sex", "xxx")
#: Entries in one file of the array.
FILE_ENTRIES = 4_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in lower case and the path of the address in column ``url``; both are empty if there is no ``://``."""
    rest = F.expr(f"substring({url}, nullif(locate('://', {url}), 0) + 3)")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def write_array(entries: DataFrame) -> list[str]:
    """Write ``entry, path_length, blocks`` as sorted arrays, send them to all executors and return their names.

    The files are ranges of about ``FILE_ENTRIES`` entries by digest, each packed by one task.
    """
    spark = entries.sparkSession
    files = entries.count() // FILE_ENTRIES + 1

    def pack(rows: pa.Table) -> pa.Table:
        digests = np.array([xxhash.xxh64_intdigest(e) for e in rows["entry"].to_pylist()], np.uint64)
        order = np.argsort(digests, kind="stable")
        table = pa.table({
            "digest": digests[order], "entry": rows["entry"].cast(pa.large_string()).take(order),
            "path_length": rows["path_length"].take(order), "blocks": rows["blocks"].take(order),
        }).combine_chunks()
        out = pa.BufferOutputStream()
        with pa.ipc.new_stream(out, table.schema) as stream:
            stream.write_table(table)
        return pa.table({"packed": pa.array([out.getvalue().to_pybytes()], pa.binary())})

    folder = output_dir(spark, "url-entries")
    packed = entries.groupBy(F.pmod(F.xxhash64("entry"), F.lit(files)).alias("file")).applyInArrow(pack, "packed binary")
    packed.select(F.col("packed").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)
    paths = [r.path for r in spark.read.format("binaryFile").load(folder).filter("length > 0").select("path").collect()]
    for path in paths:
        spark.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[-1] for path in paths]


class DigestArray:
    """One file of the array, mapped into memory."""

    def __init__(self, path: str):
        table = pa.ipc.open_stream(pa.memory_map(path)).read_all().combine_chunks()
        self.digests = table["digest"].chunk(0).to_numpy()
        self.entries, self.path_lengths, self.blocks = (table[c].chunk(0) for c in ("entry", "path_length", "blocks"))
        self.longest = pc.max(pc.utf8_length(self.entries)).as_py()

    def find(self, digests: np.ndarray, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``strings`` are entries, and where they stand."""
        low, high = np.searchsorted(self.digests, digests, "left"), np.searchsorted(self.digests, digests, "right")
        probe, at = [], []
        while len(met := np.flatnonzero(low < high)):  # again only for entries that share a digest
            stored = self.entries.take(pa.array(low[met])).to_pylist()
            same = np.array([stored[i] == strings[k] for i, k in enumerate(met.tolist())], bool)
            probe.append(met[same])
            at.append(low[met[same]])
            low[met] += 1
            low[met[same]] = high[met[same]]
        return (np.concatenate(probe), np.concatenate(at)) if probe else (np.zeros(0, np.int64),) * 2


def _suffixes(host: str, longest: int) -> Iterator[str]:
    """``host`` and the domains above it that have at most ``longest`` characters."""
    if len(host) <= longest:
        yield host
    at = host.find(".", max(len(host) - longest - 1, 0))
    while at >= 0:
        yield host[at + 1 :]
        at = host.find(".", at + 1)


def judged(urls: DataFrame, rules: DataFrame, words: Sequence[str] = HOST_WORDS) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``urls``, from its column ``url``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``.
    A rule fits its host and all below it, if the path starts with the rule's.
    The longest one that fits decides, of equally long ones that with the longer
    host; ``rule`` is its host and path. A rule written with both verdicts blocks.
    Where no rule fits, an address is blocked if ``words`` has a word of its host.

    Capitals count in paths, not in hosts. A null address, or one without
    ``://``, has an empty host and path and is allowed. Very long addresses are
    read whole. Repeated rows get equal results, an empty table none. Other
    columns are not read.
    """
    spark = urls.sparkSession
    host = F.translate("host", UPPER, LOWER)
    listed = rules.select(F.concat(host, "path").alias("entry"), F.length("path").alias("path_length"), (F.col("verdict") == BLOCK).alias("blocks")).dropna()
    named = spark.createDataFrame([(f"#{w}", 0, True) for w in words], listed.schema) if words else listed.limit(0)
    names = write_array(listed.unionByName(named).groupBy("entry", "path_length").agg(F.max("blocks").alias("blocks")))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = [DigestArray(SparkFiles.get(name)) for name in names]
        lengths = sorted({int(n) for a in arrays for n in np.unique(a.path_lengths)})
        longest = max((a.longest for a in arrays), default=0)
        for batch in batches:
            strings, row, host_length = [], [], []
            for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                found = [(d + path[:n], len(d)) for d in _suffixes(host, longest) for n in lengths if n <= len(path)] if host else []
                found += [(f"#{w}", -1) for w in set(re.findall("[a-z0-9]+", host)) if len(w) < longest]
                strings += [s for s, _ in found]
                host_length += [n for _, n in found]
                row += [i] * len(found)
            digests = np.array([xxhash.xxh64_intdigest(s) for s in strings], np.uint64)
            rule, verdict, best = [None] * len(batch), [ALLOW] * len(batch), [(-1, -1)] * len(batch)
            for array in arrays:
                for k, at in zip(*(x.tolist() for x in array.find(digests, strings))):
                    i, length = row[k], (len(strings[k]) if host_length[k] >= 0 else 0, host_length[k])
                    if length > best[i]:
                        best[i], verdict[i] = length, BLOCK if array.blocks[at].as_py() else ALLOW
                        rule[i] = strings[k] if host_length[k] >= 0 else None
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["host"], batch["path"], pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"],
            )

    host, path = host_and_path("url")
    kind = urls.schema["page_id"].dataType.simpleString()
    return urls.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string"
    )


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page in ``folder`` judged by its address, with the default rules."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judged(read(spark, folder, "pages", ["page_id", "url"]), rules)
