"""Shared inputs of one job run, each derived and stored at most once.

A job usually needs the same derived tables several times (the distinct edges,
the concepts, the fact bag, an index). ``HierarchyRun`` derives each on first
use and stores it in the shared checkpoint folder, so later steps read the
stored table instead of parsing the source lines again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hierarchy_engine.operators import graph
from hierarchy_engine.operators.closure import ClosureIndex, build_closure_index
from hierarchy_engine.operators.encoding import EncodingError, IntervalIndex, build_interval_index
from hierarchy_engine.indexstore import IndexStore, source_fingerprint
from hierarchy_engine.operators.answers import asked_concepts, encode_facts, for_every_query
from hierarchy_engine.operators.intervals import concept_bounds, interval_cover, resolve_workload
from hierarchy_engine.operators.salting import hot_keys
from hierarchy_engine.sources.tables import SourceTables, read_source_tables
from hierarchy_engine.sources.triples import hierarchy_edges, parse_lines, quarantined_lines, type_facts
from hierarchy_engine.workspace import materialize, new_run_dir, write_table


class HierarchyRun:
    """Lazily derived tables for one run of a job over one folder of source tables.

    Parsed edges, the fact bag and both indexes come from the index store
    when an earlier job already built them from the same source files.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, job: str):
        self.spark = spark
        self.tables_dir = tables_dir.rstrip("/")
        self.job = job

    @cached_property
    def run_dir(self) -> str:
        return new_run_dir(self.spark, self.job)

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as this run's table ``name`` and return the stored table."""
        return write_table(df, f"{self.run_dir}/{name}")

    @cached_property
    def sources(self) -> SourceTables:
        return read_source_tables(self.spark, self.tables_dir)

    @cached_property
    def store(self) -> IndexStore:
        return IndexStore(self.spark)

    @cached_property
    def hierarchy_key(self) -> str:
        return source_fingerprint(self.spark, f"{self.tables_dir}/tbox_lines.parquet")

    @cached_property
    def queries_key(self) -> str:
        return source_fingerprint(self.spark, f"{self.tables_dir}/type_queries.parquet")

    @cached_property
    def facts_key(self) -> str:
        return source_fingerprint(self.spark, f"{self.tables_dir}/abox_lines.parquet")

    def _stored(self, name: str, key: str, derive: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name`` of the index store, derived if no earlier job over the same files did."""
        tables, _ = self.store.get_or_build(name, key, lambda: ({name: derive()}, {}))
        return tables[name]

    @cached_property
    def hierarchy_lines(self) -> DataFrame:
        """Parsed hierarchy lines, malformed ones included."""
        return self._stored("hierarchy_lines", self.hierarchy_key, lambda: parse_lines(self.sources.tbox_lines))

    @cached_property
    def fact_lines(self) -> DataFrame:
        """Parsed fact lines, malformed ones included."""
        return self._stored("fact_lines", self.facts_key, lambda: parse_lines(self.sources.abox_lines))

    def quarantine(self, facts: bool = True) -> None:
        """Write the malformed hierarchy lines, and with ``facts`` the malformed fact lines, as tables of this run."""
        self.save("hierarchy_quarantine", quarantined_lines(self.hierarchy_lines))
        if facts:
            self.save("fact_quarantine", quarantined_lines(self.fact_lines))

    @cached_property
    def edges(self) -> DataFrame:
        """Distinct ``(parent, child)`` edges of the hierarchy lines."""
        return self._stored(
            "edges", self.hierarchy_key, lambda: hierarchy_edges(self.hierarchy_lines).select("parent", "child")
        )

    @cached_property
    def concepts(self) -> DataFrame:
        return self._stored("concepts", self.hierarchy_key, lambda: graph.concepts(self.edges))

    @cached_property
    def forest(self) -> DataFrame:
        return self._stored("forest", self.hierarchy_key, lambda: graph.spanning_forest(self.edges))

    @cached_property
    def facts(self) -> DataFrame:
        """The fact bag ``(src, line_no, instance, concept, loaded_at)``."""
        return type_facts(self.fact_lines)

    @cached_property
    def workload(self) -> DataFrame:
        """Resolved queries ``(query_id, concept)``."""
        return materialize(resolve_workload(self.sources.type_queries, self.concepts))

    @cached_property
    def asked(self) -> DataFrame:
        """Each concept that queries ask for, once: ``(query_id, concept)`` with a number of its own as ``query_id``."""
        key = f"{self.hierarchy_key}-{self.queries_key}"
        return self._stored("asked_concepts", key, lambda: asked_concepts(self.workload))

    def for_every_query(self, found: DataFrame) -> DataFrame:
        """Rows found for the concepts of :attr:`asked`, repeated for every query that asks for them."""
        return for_every_query(found, self.asked, self.workload)

    @cached_property
    def interval_index(self) -> IntervalIndex:
        def build():
            index = build_interval_index(self.edges, self.concepts, self.forest)
            meta = {"width": index.width, "bit_lengths": index.bit_lengths}
            return {"dictionary": index.dictionary, "exceptions": index.exceptions}, meta

        tables, meta = self.store.get_or_build(
            "interval", self.hierarchy_key, build, remembered_errors=(EncodingError,)
        )
        return IntervalIndex(
            dictionary=tables["dictionary"],
            exceptions=tables["exceptions"],
            width=int(meta["width"]),
            bit_lengths=[int(b) for b in meta["bit_lengths"]],
        )

    @cached_property
    def bit_lengths(self) -> list[int]:
        return self.interval_index.bit_lengths

    @cached_property
    def hot_concepts(self) -> DataFrame | None:
        """Fact concepts holding more than one task's share of the facts, with salt counts."""
        return hot_keys(self.facts, "concept")

    def closure_index(self, state_dir: str | None = None) -> ClosureIndex:
        """The closure index; a build keeps its completed rounds in ``state_dir`` to resume."""

        def build():
            index = build_closure_index(self.edges, state_dir=state_dir)
            return {"ids": index.ids, "pairs": index.pairs}, {}

        if "_closure" not in self.__dict__:
            tables, _ = self.store.get_or_build("closure", self.hierarchy_key, build)
            self.__dict__["_closure"] = ClosureIndex(ids=tables["ids"], pairs=tables["pairs"])
        return self.__dict__["_closure"]

    def rebuild_interval_index(self) -> None:
        """Build the interval index anew, stored with this run, even where an earlier job left one."""
        built = build_interval_index(self.edges)
        self.interval_index = IntervalIndex(
            dictionary=self.save("interval_index", built.dictionary),
            exceptions=self.save("exception_index", built.exceptions),
            width=built.width,
            bit_lengths=built.bit_lengths,
        )

    def rebuild_closure_index(self) -> None:
        """Build the closure index anew, stored with this run, even where an earlier job left one."""
        built = build_closure_index(self.edges)
        self.__dict__["_closure"] = ClosureIndex(
            ids=self.save("concept_ids", built.ids), pairs=self.save("closure_index", built.pairs)
        )

    def _encoded_by_lo(self) -> DataFrame:
        encoded = encode_facts(self.facts, self.interval_index.dictionary, self.hot_concepts)
        return encoded.repartitionByRange("lo", "src", "line_no").sortWithinPartitions("lo")

    def reencode_facts(self) -> None:
        """Encode the facts anew, stored with this run, even where an earlier job left them."""
        self.encoded_facts_table = self.save("encoded_facts", self._encoded_by_lo())

    @cached_property
    def encoded_facts_table(self) -> DataFrame:
        """Facts keyed by interval id ``(instance, lo, src, line_no)``, stored with their dictionary.

        Read straight from the stored Parquet table, sorted by ``lo``, so range
        filters on ``lo`` are pushed into the scan. The facts of a popular concept span several files.
        """
        index = self.interval_index

        def build():
            return {"encoded_facts": self._encoded_by_lo(), "dictionary": index.dictionary}, {"width": index.width}

        key = f"{self.hierarchy_key}-{self.facts_key}"
        tables, _ = self.store.get_or_build("encoded_facts", key, build)
        return tables["encoded_facts"]

    @property
    def encoded_facts(self) -> DataFrame:
        """The stored encoded facts. They are not cached: scans of the sorted table prune by ``lo``."""
        return self.encoded_facts_table

    @cached_property
    def asked_cover(self) -> DataFrame:
        """Cover intervals of the concepts of :attr:`asked`, stored with the index and workload they came from."""
        index = self.interval_index

        def build():
            bounds = concept_bounds(self.asked, index.dictionary)
            return {"cover": interval_cover(bounds, index.exceptions, index.width, index.bit_lengths)}, {}

        key = f"{self.hierarchy_key}-{self.queries_key}"
        tables, _ = self.store.get_or_build("asked_cover", key, build)
        return tables["cover"]

    def known(self, df: DataFrame, column: str = "concept") -> DataFrame:
        """Rows of ``df`` whose ``column`` is a concept of the hierarchy."""
        return df.join(self.concepts.select(F.col("concept").alias(column)), column, "left_semi")
