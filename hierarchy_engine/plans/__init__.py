"""Named jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding ``tbox_lines``, ``abox_lines`` and
``type_queries`` as Parquet. Jobs that store results write them below the
shared checkpoint folder (see :mod:`hierarchy_engine.workspace`).
"""

from hierarchy_engine.plans.curation import (
    explain_type_answers,
    repair_unknown_concepts,
    sibling_overlaps,
    simplify_hierarchy,
    summarise_links_by_concept,
)
from hierarchy_engine.plans.deliveries import answer_counts_by_export_day, fact_load_delays
from hierarchy_engine.plans.discovery import answer_link_queries, concept_catalogue, suggest_related_concepts
from hierarchy_engine.plans.extents import (
    approx_concept_extent_sizes,
    approx_distinct_instances_per_query,
    concept_extent_sizes,
    inferred_types,
    instance_type_counts,
    most_specific_types,
)
from hierarchy_engine.plans.hierarchy import (
    concepts,
    extra_children,
    extra_edges,
    leaf_edges,
    leaves,
    multi_parent_concepts,
    multi_parent_edges,
    parent_count_histogram,
    parent_counts,
    roots,
    spanning_forest,
)
from hierarchy_engine.plans.indexes import (
    build_closure_index,
    build_interval_index,
    closure_growth_by_round,
    concept_ids,
    cyclic_concepts,
    descendant_counts,
    encode_edges,
    exception_index,
    forest_depths,
    forest_unreached_concepts,
    hierarchy_profile_by_level,
    hierarchy_stats,
    interval_index_checks,
    path_codes,
    reload_closure_index,
    reload_interval_index,
    root_codes,
    sibling_codes,
)
from hierarchy_engine.plans.ingest import (
    direct_fact_counts,
    duplicate_edges,
    duplicate_facts,
    ingest_abox,
    ingest_tbox,
    malformed_lines,
    unknown_concept_facts,
    unresolved_queries,
)
from hierarchy_engine.plans.queries import (
    answer_type_queries_closure,
    answer_type_queries_interval,
    answer_variant_counts,
    concept_bounds,
    distinct_instances,
    encode_facts,
    escaping_edges,
    inherited_instances,
    instances_of_concept,
    interval_cover,
    run_type_query_benchmark,
    sample_workload,
    sampled_benchmark,
    strategy_mismatches,
    strict_subconcepts,
    subconcepts_by_closure,
    subconcepts_by_interval,
    superconcepts_by_closure,
    tree_descendants,
    typed_answers_with_source,
)

__all__ = [name for name in dir() if not name.startswith("_")]
