"""Extract the main text of web pages using templates inferred from all pages of each host.

1. Group tokens with the same occurrence count on every page of a host into equivalence classes.
   A token's occurrence vector is never materialised; a sum of per-page hashes represents it.
2. Compute each page's class placements and slot statistics, then aggregate them into one nested
   template per host (see ``html_templates``).
3. Apply the host's template to each page.

Pages are never grouped by host; they only contribute partial aggregates. A host's classes and
template are attached with a broadcast join if they fit the size limit, or a salted join otherwise.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import combine_hashes, hash_strings
from fundloom.llm.batches import ARROW_BATCH_BYTES, Columns, chunked_udf, map_chunks
from fundloom.llm.documents import salted_left_join, sanitise_text
from fundloom.llm.html_templates import (
    Placement,
    Template,
    build_template,
    place_classes,
    extract_without_template,
    extract_content_blocks,
)
from fundloom.llm.html_tokens import Token, tokenise
from fundloom.llm.staging import Workspace, stage
from fundloom.operators.frames import skewed_lookup

# Minimum support for a frequent token or placement, as a count and a fraction of a host's pages.
# The fraction caps a template at the size of twenty average pages, regardless of the page count.
MIN_PAGES = 5
MIN_PAGE_SHARE = 0.05
MAX_BROADCAST_BYTES = 32 << 20


def extract_main_text(
    pages: DataFrame, templates: DataFrame | None = None
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks, joined in order by single spaces.

    Parses the full ``html``, decoding character references and collapsing whitespace. Removes
    static template text, slots of links or boilerplate, and elements marked up as menus, adverts,
    comments or similar. ``templates`` are inferred from ``pages`` if not provided. ``by_template``
    is false when extraction falls back to the page's own structure: its ``url`` is null, its host
    has too few pages, or the template does not match, e.g. it would keep too little of the
    article. An article duplicated across many pages is kept on each of them.

    Null html or a page without prose yields an empty text. All rows are preserved, including
    duplicates. Existing ``text`` and ``by_template`` columns are replaced, and empty input yields
    empty output.
    """

    def extract(hosts: pa.Array, htmls: pa.Array, entries: pa.Array) -> Columns:
        texts, by_template = [], []
        for _, tokens, template in _parse_pages(hosts, htmls, entries, _load_template):
            blocks = extract_content_blocks(tokens, template)
            by_template.append(blocks is not None)
            texts.append(
                " ".join(extract_without_template(tokens) if blocks is None else blocks)
            )
        return {"text": texts, "by_template": by_template}

    templates = infer_templates(pages) if templates is None else templates
    rows = pages.drop("text", "by_template").select(
        _extract_host(), F.struct("*").alias("row")
    )
    extract_udf = chunked_udf(
        extract, "text string, by_template boolean", ARROW_BATCH_BYTES
    )
    extracted = extract_udf("host", sanitise_text("row.html"), "entries").alias("found")
    return (
        _join_host_entries(rows, templates, "row.url")
        .select("row", extracted)
        .select("row.*", "found.*")
    )


def infer_templates(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` that has a template, with its transitions in ``entries``."""
    host_pages = pages.select(
        _extract_host(), "url", sanitise_text("html").alias("html")
    ).filter("host <> ''")
    with Workspace(pages.sparkSession) as workspace:
        hosts, classes = _build_equivalence_classes(host_pages, workspace)
        schema = (
            "host string, class_id long, parent long, keys array<long>, marks array<string>, "
            "pages long, sums array<long>"
        )
        with_classes = _join_host_entries(host_pages, classes, "url").filter(
            F.isnotnull("entries")
        )
        partial_sums = map_chunks(
            with_classes, _aggregate_placements, schema, ARROW_BATCH_BYTES
        )
        placement_cols = ["host", *Placement._fields]
        ordered_totals = F.sort_array(F.collect_list(F.struct("pos", "total")))["total"]
        per_host = (
            partial_sums.select(*placement_cols, "pages", F.posexplode("sums"))
            .groupBy(*placement_cols, "pos")
            .agg(F.sum("pages").alias("pages"), F.sum("col").alias("total"))
            .transform(_filter_frequent, hosts)
            .groupBy(*placement_cols, "n_chars")
            .agg(ordered_totals.alias("sums"))
            .groupBy("host", "n_chars")
            .agg(
                F.collect_list(F.struct(*Placement._fields, "sums")).alias("placements")
            )
        )
        entries = chunked_udf(_build_templates, "array<long>")("placements", "n_chars")
        return stage(per_host.select("host", entries.alias("entries")))


def _extract_host() -> Column:
    host_pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:\s]*)"
    return F.lower(F.regexp_extract(sanitise_text("url"), host_pattern, 1)).alias(
        "host"
    )


def _build_equivalence_classes(
    host_pages: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return per-host page and character counts, and flat (key, class) pairs of frequent tokens."""
    schema = "host string, key long, pages long, vector long, n_chars long"
    tokens = workspace.stage(
        map_chunks(host_pages, _count_tokens, schema, ARROW_BATCH_BYTES)
        .groupBy("host", "key")
        .agg(
            F.sum("pages").alias("pages"),
            F.xxhash64(F.sum(F.col("vector").cast("decimal(28,0)"))).alias("class_id"),
            F.sum("n_chars").alias("n_chars"),
        )
        .filter(F.col("pages") >= MIN_PAGES)
    )
    # Every page's root token carries its character count, so the maxima are the host totals.
    totals = F.max("pages").alias("n_pages"), F.max("n_chars").alias("n_chars")
    hosts = workspace.stage(tokens.groupBy("host").agg(*totals))
    entries = F.flatten(F.collect_list(F.array("key", "class_id"))).alias("entries")
    return hosts, workspace.stage(
        _filter_frequent(tokens.drop("n_chars"), hosts).groupBy("host").agg(entries)
    )


def _filter_frequent(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    with_totals = skewed_lookup(
        rows.filter(F.col("pages") >= MIN_PAGES), hosts, ["host"], "n_pages"
    )
    return with_totals.filter(F.col("pages") >= MIN_PAGE_SHARE * F.col("n_pages"))


def _join_host_entries(
    pages: DataFrame, host_entries: DataFrame, salt_by: str
) -> DataFrame:
    n_bytes = host_entries.agg(
        F.sum(8 * F.size("entries") + F.octet_length("host") + 64)
    ).first()[0]
    if (n_bytes or 0) <= MAX_BROADCAST_BYTES:
        return pages.join(F.broadcast(host_entries), "host", "left")
    return salted_left_join(pages, host_entries, "host", salt_by)


def _count_tokens(chunk: pa.RecordBatch) -> Columns:
    keys, counts, n_distinct, n_chars = [], [], [], []
    for html in chunk["html"].to_pylist():
        tokens = tokenise(html)
        occurrences = Counter([token.key for token in tokens])
        keys += occurrences
        counts += occurrences.values()
        n_distinct.append(len(occurrences))
        n_chars += [sum(len(token.text) for token in tokens)] + [0] * (
            len(occurrences) - 1
        )
    page_ids = np.repeat(np.arange(chunk.num_rows), n_distinct)
    # Truncate hashes to 40 bits so a chunk's sum does not overflow. Equal vectors give equal sums.
    vector = (
        combine_hashes(hash_strings(chunk["html"])[page_ids], counts) >> 24
    ).astype(np.int64)
    columns = {
        "host": chunk["host"].take(page_ids),
        "key": keys,
        "vector": vector,
        "n_chars": n_chars,
    }
    groups = pa.table(columns).group_by(["host", "key"], use_threads=False)
    aggregated = groups.aggregate(
        [([], "count_all"), ("vector", "sum"), ("n_chars", "sum")]
    )
    return dict(zip(["host", "key", "pages", "vector", "n_chars"], aggregated.columns))


def _parse_pages(
    hosts: pa.Array,
    htmls: pa.Array,
    entries: pa.Array,
    load: Callable[[list[int]], object],
) -> Iterator[tuple[str, list[Token], object]]:
    """Yield each page's host, tokens and entries, deserialised by ``load`` once per host."""
    cache = {}
    for i, (host, html) in enumerate(zip(hosts.to_pylist(), htmls.to_pylist())):
        if host not in cache:
            cache[host] = load(entries[i].as_py() or [])
        yield host, tokenise(html), cache[host]


def _aggregate_placements(chunk: pa.RecordBatch) -> Columns:
    pages = _parse_pages(chunk["host"], chunk["html"], chunk["entries"], _load_classes)
    groups = defaultdict(list)
    for host, tokens, class_by_key in pages:
        for placement, sums in place_classes(tokens, class_by_key).items():
            groups[host, *placement].append(sums)
    key_cols = "host", *Placement._fields
    return {name: [key[i] for key in groups] for i, name in enumerate(key_cols)} | {
        "pages": list(map(len, groups.values())),
        "sums": [list(map(sum, zip(*page_sums))) for page_sums in groups.values()],
    }


def _build_templates(per_host: pa.Array, n_chars: pa.Array) -> list[list[int]]:
    """Build each host's template as flat (transition, slot, ``content`` value or -1) triples."""
    templates = []
    for rows, n_host_chars in zip(per_host.to_pylist(), n_chars.to_pylist()):
        placements = {
            Placement(class_id, parent, tuple(keys), tuple(marks)): sums
            for class_id, parent, keys, marks, sums in map(dict.values, rows)
        }
        transitions, content = build_template(placements, n_host_chars)
        triples = (
            (key, slot, int(content.get(slot, -1))) for key, slot in transitions.items()
        )
        templates.append([value for triple in triples for value in triple])
    return templates


def _load_classes(entries: list[int]) -> dict[int, int]:
    return dict(zip(entries[::2], entries[1::2]))


def _load_template(entries: list[int]) -> Template:
    transition_keys = entries[::3]
    slots = entries[1::3]
    values = entries[2::3]
    content = {slot: bool(value) for slot, value in zip(slots, values) if value >= 0}
    return Template(dict(zip(transition_keys, slots)), content)
