"""Search the full GIF catalog for any number of terms, with unlimited pagination depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, max_by, struct, zeroifnull

from pawtally.functions.text import ascii_lower, slug_terms
from pawtally.operators.paging import ROW_NO, Cursor, Ordering, PagedLists
from pawtally.operators.skew import join_lookup
from pawtally.operators.substring_index import SubstringIndex
from pawtally.operators.versions import latest_per_key
from pawtally.presets import GifSearch
from pawtally.schemas import GIF_CATALOG, GIF_STORE
from pawtally.sources.parts import DerivedParts
from pawtally.sources.tables import read_table
from pawtally.workspace import materialize, output_folder, run_concurrently

NEWEST_FIRST = Ordering(
    ("trending_datetime", "gif_id"), descending=("trending_datetime",)
)


class CatalogSearch:
    """Catalog search that persists its index and most recent results under ``out_dir``.

    A GIF matches if the term is a substring of the slug in its latest entry. Matching is
    case-insensitive for ASCII letters only, and all characters are treated as literals.
    """

    def __init__(self, spark: SparkSession, out_dir: str) -> None:
        self._spark = spark
        # The subfolder is named after the index format, so an index in an older format is rebuilt.
        self._parts = DerivedParts(spark, f"{out_dir}/catalog_search/index/blocks")
        self._results = PagedLists(
            spark, f"{out_dir}/catalog_search/results", "term", NEWEST_FIRST
        )

    def refresh(self, data_dir: str) -> None:
        """Update the index incrementally, limiting reads mostly to new catalog files."""
        self._parts.refresh(data_dir, GIF_CATALOG, _index_entries)

    def answer(
        self, terms: DataFrame, page_size: int = GifSearch.page_size
    ) -> DataFrame:
        """Save the matches for each non-empty ``term``, newest first, and return page metadata.

        A term without matches gets one empty page.
        """
        queries = (
            terms.filter("term != ''")
            .select(ascii_lower("term").alias("term"))
            .distinct()
        )
        pages = self._save_matches(queries, page_size)
        return queries.join(pages, "term", "left").select(
            "term",
            zeroifnull("page_offset").alias("page_offset"),
            zeroifnull("row_count").alias("gif_count"),
            zeroifnull("total_count").alias("total_count"),
            col("first.gif_id").alias("first_gif_id"),
            col("last.gif_id").alias("last_gif_id"),
        )

    def page(self, term: str, after: Cursor | None = None) -> DataFrame:
        """Return the sorted page of GIFs after the cursor, for a term already saved by `answer`."""
        return self._results.page(ascii_lower(lit(term)), after).drop("text_no")

    def _save_matches(self, terms: DataFrame, page_size: int) -> DataFrame:
        """Save the paginated matches for ``terms``, excluding superseded entries.

        Each index part is deduplicated separately, so all parts are checked for newer entries.
        """
        part_paths = self._parts.paths()
        if not part_paths:
            raise FileNotFoundError(
                f"{self._parts.folder} holds no index; refresh it first"
            )
        index = SubstringIndex.open(self._spark, *part_paths)
        probes = index.probes(terms)
        gifs = index.texts_under(probes).drop("text", *GIF_CATALOG.key)
        if len(part_paths) > 1:
            latest = max_by("text_no", struct(*GIF_CATALOG.key, "text_no")).alias(
                "text_no"
            )
            entries = index.texts.join(gifs.select("gif_id").distinct(), "gif_id")
            latest_entries = entries.groupBy("gif_id").agg(latest).drop("gif_id")
            gifs = materialize(
                join_lookup(gifs, latest_entries, ["text_no"], "left_semi")
            )
        return self._results.save(
            gifs,
            page_size,
            lambda numbered: index.find_sets(
                probes, _with_search_text(numbered), ROW_NO
            ),
        )


def _with_search_text(gifs: DataFrame) -> DataFrame:
    return gifs.withColumn("text", ascii_lower("slug"))


def _index_entries(entries: DataFrame, folder: str) -> None:
    gifs = latest_per_key(
        entries.filter(col("gif_id").isNotNull()), ["gif_id"], GIF_CATALOG.key
    )
    SubstringIndex.build(_with_search_text(gifs), folder, NEWEST_FIRST.sort_keys())


def catalog_term_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    terms: DataFrame | Sequence[str] | None = None,
) -> DataFrame:
    """Search the full GIF catalog for a batch of terms and return one row per result page.

    ``terms`` is a sequence or a DataFrame with a ``term`` column; it defaults to all slug terms of
    the stored pet GIFs. Each row has the page's GIF count, the term's total, and the page's first
    and last GIF IDs. Use `CatalogSearch` with the same ``out_dir`` to fetch any page. Later
    searches with that ``out_dir`` index only new catalog entries.
    """
    if terms is None:
        slug_term = explode(slug_terms("slug", "gif_id"))
        terms = read_table(spark, data_dir, GIF_STORE).select(slug_term.alias("term"))
    elif not isinstance(terms, DataFrame):
        terms = spark.createDataFrame([(term,) for term in terms], "term string")
    search = CatalogSearch(spark, output_folder(spark, out_dir))
    distinct_terms, _ = run_concurrently(
        spark,
        lambda: materialize(terms.select("term").distinct()),
        lambda: search.refresh(data_dir),
    )
    return search.answer(distinct_terms)
