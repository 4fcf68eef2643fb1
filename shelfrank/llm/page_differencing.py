"""Extract the main text of web pages by removing the lines they share with neighbouring pages.

Pages on the same host with similar paths use the same template. Each page is aligned with its nearest
such neighbours by the longest common subsequence (LCS) of their text lines, and aligned lines are removed.
Only line hashes are shuffled for the comparison, and hosts of any size are partitioned into short runs of pages.
Duplicates of a page count as a single neighbour and all have the same lines removed.

Differencing cannot detect adverts and comments that vary between pages, and it would remove a
paragraph quoted by two articles. Where the markup identifies these parts, it takes precedence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelfrank.llm.corpus import deduplicate_by_id, to_valid_utf8
from shelfrank.llm.layout import join_counted, with_global_index
from shelfrank.llm.page_lines import Role, extract_page_lines
from shelfrank.llm.sparse_joins import sparse_left_join
from shelfrank.llm.url_rules import extract_host, extract_path
from shelfrank.llm.words import rebatch_by_text_size
from shelfrank.plans.lineage import checkpointed, materialize
from shelfrank.plans.parallel import union_all
from shelfrank.plans.skew import point_lookup

_PAGES_PER_RUN = 64
_MASK_CACHE_SIZE = 256
_RADIUS_GROWTH_FACTOR = 16
_OUTLINE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "family": pa.binary(),
        "hashes": pa.binary(),
        "roles": pa.binary(),
    }
)
# Neighbours sort nearest first. ``shared`` indexes the non-boilerplate lines; ``furniture`` holds boilerplate hashes.
_NEIGHBOUR_TYPE = pa.struct(
    {
        "distance": pa.list_(pa.int64()),
        "shared": pa.list_(pa.int32()),
        "furniture": pa.list_(pa.int64()),
    }
)
_NEIGHBOUR_MATCHES_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "partners": pa.list_(_NEIGHBOUR_TYPE),
        "goes_on": pa.bool_(),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared": pa.int64(),
        "n_marked": pa.int64(),
    }
)


def main_texts(
    pages: DataFrame, n_neighbours: int = 2, trust_markup: bool = True
) -> DataFrame:
    """Return page_id, url and main ``text`` (space-joined lines) for each (page_id, url, html) row.

    A line is removed if it aligns with each of the page's ``n_neighbours`` nearest neighbours. Pages on a host
    that differ at most in boilerplate are duplicates, represented by the first one. A neighbour that would
    remove all of the page's content is skipped, and the search expands, up to the whole host if needed.
    With ``trust_markup``, prose inside an article is always kept, and lines marked as boilerplate are removed
    even if they are not shared. ``n_shared`` and ``n_marked`` count the lines removed for each reason.

    A page with no host, or the only page on its host, has no neighbours. Null html is treated as empty.
    Rows with a null id are dropped, rows are deduplicated by id, other columns are ignored, and empty
    input produces empty output.
    """
    if not 1 <= n_neighbours < _PAGES_PER_RUN // 2:
        raise ValueError(
            f"A page needs between 1 and {_PAGES_PER_RUN // 2 - 1} partners: {n_neighbours}"
        )
    unique_pages = deduplicate_by_id(
        pages.select(F.col("page_id").cast("long"), "url", "html"), "page_id", "html"
    )
    unique_pages = unique_pages.select(
        "page_id", "url", to_valid_utf8("html").alias("text")
    )
    urls = unique_pages.select(
        "page_id", extract_host("url").alias("host"), extract_path("url").alias("path")
    ).where("host != ''")

    outlines = checkpointed(
        unique_pages.select("page_id", extract_host("url").alias("host"), "text")
        .where("host != ''")
        .mapInArrow(
            lambda batches: _build_outlines(batches, trust_markup),
            from_arrow_schema(_OUTLINE_SCHEMA),
        )
    )
    fingerprints = outlines.select("page_id", "family")
    representatives = checkpointed(
        fingerprints.join(urls.hint("merge"), "page_id")
        .groupBy("family")
        .agg(
            F.min(F.struct("host", "path", "page_id")).alias("first"),
            F.count("*").alias("occurrences"),
        )
        .select(
            "first.*",
            F.when(F.col("occurrences") > 1, F.col("family")).alias("family"),
            "occurrences",
        )
    )
    page_order = with_global_index(
        representatives.select("page_id", "host", "path"), "host", "path", "page_id"
    )
    template_lines = _find_template_lines(
        outlines.drop("family"), page_order, n_neighbours
    )
    duplicate_groups = (
        representatives.where("occurrences > 1")
        .drop("host", "path")
        .join(template_lines.hint("merge"), "page_id")
    )
    duplicates = join_counted(
        fingerprints,
        duplicate_groups.withColumnRenamed("page_id", "first_id"),
        "family",
    )
    all_template_lines = union_all(
        [
            template_lines,
            duplicates.where("page_id != first_id").select(template_lines.columns),
        ]
    )
    return sparse_left_join(unique_pages, all_template_lines, "page_id").mapInArrow(
        lambda batches: _extract_text(batches, trust_markup),
        from_arrow_schema(_EXTRACTED_SCHEMA),
    )


def _find_template_lines(
    outlines: DataFrame, page_order: DataFrame, n_neighbours: int
) -> DataFrame:
    """Return page_id, ``shared`` and ``furniture`` for indexed pages that share lines with all selected neighbours."""
    radius, results = n_neighbours + 1, []
    pages = outlines.join(page_order.hint("merge"), "page_id").withColumn(
        "asks", F.lit(True)
    )
    while True:
        matches = materialize(
            _match_neighbours_in_radius(pages, n_neighbours, radius),
            searching=F.count_if("searching"),
        )
        results.append(matches.frame.where(~F.col("searching")))
        if not matches.metrics["searching"]:
            return (
                union_all(results)
                .where("size(shared) > 0 OR size(furniture) > 0")
                .drop("searching")
            )
        radius *= _RADIUS_GROWTH_FACTOR
        pending = materialize(
            matches.frame.where("searching").select(
                "page_id", F.lit(True).alias("asks")
            )
        )
        runs = (
            page_order.join(pending.for_join(), "page_id")
            .select(_explode_runs_in_radius(radius).alias("run"))
            .distinct()
        )
        candidates = page_order.withColumn(
            "run", F.floor(F.col("place") / _PAGES_PER_RUN)
        ).join(runs.hint("merge"), "run")
        lookup_keys = materialize(
            candidates.drop("run").join(pending.for_join(), "page_id", "left")
        )
        pages = point_lookup(lookup_keys, outlines, ["page_id"], largest=1)


def _match_neighbours_in_radius(
    pages: DataFrame, n_neighbours: int, radius: int
) -> DataFrame:
    """Find the lines each query page (``asks``) shares with its nearest neighbours within ``radius``.

    ``searching`` flags pages that need a larger radius.
    """
    nearest = F.slice(
        F.sort_array(F.flatten(F.collect_list("partners"))), 1, n_neighbours
    )
    intersections = [
        F.aggregate(
            nearest[name], F.get(nearest[name], 0), lambda a, b: F.array_intersect(a, b)
        ).alias(name)
        for name in ("shared", "furniture")
    ]
    return (
        pages.withColumn("run", _explode_runs_in_radius(radius))
        .groupBy("run")
        .applyInArrow(
            lambda run: _diff_pages_in_run(run, n_neighbours, radius),
            from_arrow_schema(_NEIGHBOUR_MATCHES_SCHEMA),
        )
        .groupBy("page_id")
        .agg(
            *intersections,
            (F.bool_or("goes_on") & (F.size(nearest) < n_neighbours)).alias(
                "searching"
            ),
        )
    )


def _explode_runs_in_radius(radius: int) -> Column:
    first_run, last_run = (
        F.floor((F.col("place") + offset) / _PAGES_PER_RUN)
        for offset in (-radius, radius)
    )
    return F.explode(F.sequence(F.greatest(first_run, F.lit(0)), last_run))


def find_lcs_positions(sequence: np.ndarray, other: np.ndarray) -> list[int]:
    """Return the positions in ``sequence`` of a longest common subsequence, in linear space (Hirschberg, 1975)."""
    prefix_len = _common_prefix_length(sequence, other)
    suffix_len = _common_prefix_length(
        sequence[prefix_len:][::-1], other[prefix_len:][::-1]
    )
    affix_positions = [
        *range(prefix_len),
        *range(len(sequence) - suffix_len, len(sequence)),
    ]
    sequence = sequence[prefix_len : len(sequence) - suffix_len]
    other = other[prefix_len : len(other) - suffix_len]
    if len(sequence) <= 1 or not len(other):
        return affix_positions + [prefix_len] * (
            len(sequence) == 1 and sequence[0] in other
        )
    mid = len(sequence) // 2
    lengths = (
        _lcs_prefix_lengths(sequence[:mid], other)
        + _lcs_prefix_lengths(sequence[mid:][::-1], other[::-1])[::-1]
    )
    split = int(lengths.argmax())
    left = find_lcs_positions(sequence[:mid], other[:split])
    right = find_lcs_positions(sequence[mid:], other[split:])
    return (
        affix_positions
        + [prefix_len + position for position in left]
        + [prefix_len + mid + position for position in right]
    )


def _common_prefix_length(sequence: np.ndarray, other: np.ndarray) -> int:
    size = min(len(sequence), len(other))
    return int(np.append(sequence[:size] != other[:size], True).argmax())


def _lcs_prefix_lengths(sequence: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``sequence`` with each prefix of ``other``.

    Each row of the dynamic programming table is one integer, with a bit set wherever the length does not increase.
    A few bitwise operations produce the next row (Hyyrö, "Bit-parallel LCS-length computation", 2004).
    """

    @lru_cache(_MASK_CACHE_SIZE)
    def get_match_mask(line_hash: int) -> int:
        return int.from_bytes(
            np.packbits(other == line_hash, bitorder="little").tobytes(), "little"
        )

    row_bits = full_mask = (1 << len(other)) - 1
    for line_hash in sequence.tolist():
        matched = row_bits & get_match_mask(line_hash)
        row_bits = ((row_bits + matched) | (row_bits ^ matched)) & full_mask
    increments = np.frombuffer(
        (row_bits ^ full_mask).to_bytes(len(other) // 8 + 1, "little"), np.uint8
    )
    return np.append(
        0,
        np.cumsum(
            np.unpackbits(increments, count=len(other), bitorder="little"),
            dtype=np.int64,
        ),
    )


def _parse_lines(page: str, trust_markup: bool) -> list[tuple[str, Role]]:
    lines = extract_page_lines(page)
    return lines if trust_markup else [(text, Role.UNKNOWN) for text, _ in lines]


def _build_outlines(
    batches: Iterator[pa.RecordBatch], trust_markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        pages = [_parse_lines(page, trust_markup) for page in batch["text"].to_pylist()]
        hashes = [
            b"".join(xxhash.xxh3_64_digest(text.encode()) for text, _ in lines)
            for lines in pages
        ]
        roles = [bytes(role for _, role in lines) for lines in pages]
        fingerprints = list(
            map(_fingerprint_page, batch["host"].to_pylist(), hashes, roles)
        )
        yield pa.record_batch(
            [batch["page_id"], fingerprints, hashes, roles], _OUTLINE_SCHEMA
        )


def _fingerprint_page(host: str, hashes: bytes, roles: bytes) -> bytes:
    """Hash the host and non-boilerplate lines, so duplicate pages on a host get the same digest."""
    content_hashes = np.frombuffer(hashes, np.int64)[
        np.frombuffer(roles, np.uint8) != Role.FURNITURE
    ]
    return xxhash.xxh3_128_digest(
        xxhash.xxh3_128_digest(host.encode()) + content_hashes.tobytes()
    )


def _diff_pages_in_run(run: pa.Table, n_neighbours: int, radius: int) -> pa.Table:
    """Diff each query page against its nearest neighbours in one run.

    ``goes_on`` flags pages whose host extends to the edge of the search radius.
    """
    pages = [
        page | {"hashes": np.frombuffer(page["hashes"], np.int64).tolist()}
        for page in run.to_pylist()
    ]
    start = pages[0]["run"] * _PAGES_PER_RUN
    pages_by_index = {page["place"]: page for page in pages}
    results = []
    for page in pages:
        content_positions = [
            position
            for position, role in enumerate(page["roles"])
            if role != Role.FURNITURE
        ]
        if not (page["asks"] and content_positions):
            continue
        index = page["place"]
        candidates = map(
            pages_by_index.get,
            range(
                max(start, index - radius),
                min(start + _PAGES_PER_RUN, index + radius + 1),
            ),
        )
        neighbours = [
            other
            for other in candidates
            if other and other is not page and other["host"] == page["host"]
        ]
        can_expand = any(abs(other["place"] - index) == radius for other in neighbours)
        nearest = list(
            islice(
                _select_informative_neighbours(page, content_positions, neighbours),
                n_neighbours,
            )
        )
        results.append(
            {"page_id": page["page_id"], "partners": nearest, "goes_on": can_expand}
        )
    return pa.Table.from_pylist(results, _NEIGHBOUR_MATCHES_SCHEMA)


def _select_informative_neighbours(
    page: dict, content_positions: list[int], neighbours: list[dict]
) -> Iterator[dict]:
    """Yield neighbours that do not match every content line, by longest common path prefix, then index distance."""

    def distance(other: dict) -> list[int]:
        return [
            -len(commonprefix([page["path"], other["path"]])),
            abs(other["place"] - page["place"]),
            other["place"],
        ]

    boilerplate_positions = [
        position
        for position, role in enumerate(page["roles"])
        if role == Role.FURNITURE
    ]
    keys = _hash_with_occurrence_index(
        [page["hashes"][position] for position in boilerplate_positions]
    )
    for other in sorted(neighbours, key=distance):
        aligned = _find_shared_lines(page["hashes"], other["hashes"])
        if not aligned.issuperset(content_positions):
            yield {
                "distance": distance(other),
                "shared": [
                    index
                    for index, position in enumerate(content_positions)
                    if position in aligned
                ],
                "furniture": [
                    key
                    for key, position in zip(keys, boilerplate_positions)
                    if position in aligned
                ],
            }


def _hash_with_occurrence_index(hashes: list[int]) -> list[int]:
    """XOR each hash with its occurrence index to distinguish repeats, regardless of the lines between them."""
    counts, keys = Counter(), []
    for line_hash in hashes:
        keys.append(line_hash ^ counts[line_hash])
        counts[line_hash] += 1
    return keys


def _find_shared_lines(page_hashes: list[int], other_hashes: list[int]) -> set[int]:
    """Return the aligned positions in ``page_hashes``. Lines unique to one page cannot align and are dropped first."""
    common = set(page_hashes).intersection(other_hashes)
    if not common:
        return set()
    positions = [
        position for position, line in enumerate(page_hashes) if line in common
    ]
    page_hashes, other_hashes = (
        np.array([line for line in lines if line in common])
        for lines in (page_hashes, other_hashes)
    )
    return {positions[index] for index in find_lcs_positions(page_hashes, other_hashes)}


def _extract_text(
    batches: Iterator[pa.RecordBatch], trust_markup: bool
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        texts, n_shared, n_marked = [], [], []
        for page, shared_indices, shared_boilerplate in zip(
            *(batch[name].to_pylist() for name in ("text", "shared", "furniture"))
        ):
            lines, shared_indices = _parse_lines(page, trust_markup), set(
                shared_indices or ()
            )
            content = enumerate(line for line in lines if line[1] != Role.FURNITURE)
            main_lines = [
                text
                for index, (text, role) in content
                if index not in shared_indices or role == Role.PROSE
            ]
            hashes = b"".join(
                xxhash.xxh3_64_digest(text.encode())
                for text, role in lines
                if role == Role.FURNITURE
            )
            unshared_boilerplate = set(
                _hash_with_occurrence_index(np.frombuffer(hashes, np.int64).tolist())
            ).difference(shared_boilerplate or ())
            texts.append(" ".join(main_lines))
            n_shared.append(len(lines) - len(main_lines) - len(unshared_boilerplate))
            n_marked.append(len(unshared_boilerplate))
        yield pa.record_batch(
            [batch["page_id"], batch["url"], texts, n_shared, n_marked],
            _EXTRACTED_SCHEMA,
        )
