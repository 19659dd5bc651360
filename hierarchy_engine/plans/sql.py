"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the views ``tbox_lines``,
``abox_lines`` and ``type_queries``. It derives everything by plain
reachability, independent of both index encodings, and serves as a test
oracle for the Spark jobs.
"""

from __future__ import annotations

from hierarchy_engine.functions.terms import TRIPLE_PATTERN

_P = TRIPLE_PATTERN

# Shared definitions: distinct edges, concepts, kept facts, resolved workload,
# the spanning forest, extra edges, the interval dictionary and the closure.
VIEWS_SQL = f"""
WITH RECURSIVE
tbox AS (SELECT DISTINCT src, line_no, line FROM tbox_lines),
tparsed AS (
  SELECT src, line_no, line,
         regexp_extract(line, '{_P}', 1) AS s, regexp_extract(line, '{_P}', 3) AS o
  FROM tbox),
edges AS (SELECT DISTINCT o AS parent, s AS child FROM tparsed WHERE s <> ''),
edge_lines AS (
  SELECT o AS parent, s AS child, count(DISTINCT (src, line_no, line)) AS n_lines
  FROM tparsed WHERE s <> '' GROUP BY o, s),
concepts AS (SELECT parent AS concept FROM edges UNION SELECT child FROM edges),
abox AS (SELECT DISTINCT src, line_no, line, loaded_at FROM abox_lines),
facts AS (
  SELECT src, line_no,
         regexp_extract(line, '{_P}', 1) AS instance, regexp_extract(line, '{_P}', 3) AS concept, loaded_at
  FROM abox WHERE regexp_extract(line, '{_P}', 1) <> ''),
workload AS (SELECT query_id, concept FROM type_queries WHERE concept IN (SELECT concept FROM concepts)),
forest AS (SELECT min(parent) AS parent, child FROM edges GROUP BY child),
extra_edges AS (SELECT parent, child FROM edges EXCEPT SELECT parent, child FROM forest),
roots AS (SELECT concept FROM concepts WHERE concept NOT IN (SELECT child FROM edges)),
local_codes AS (
  SELECT f.parent, c.concept,
         row_number() OVER (PARTITION BY f.parent ORDER BY c.concept) AS local_id,
         length(bin(count(*) OVER (PARTITION BY f.parent))) AS local_bits
  FROM concepts c LEFT JOIN forest f ON f.child = c.concept),
codes(concept, code, bits, depth) AS (
  SELECT concept, CAST(local_id AS BIGINT), CAST(local_bits AS INT), 0
  FROM local_codes WHERE parent IS NULL
  UNION ALL
  SELECT l.concept, (p.code << l.local_bits) + l.local_id, CAST(p.bits + l.local_bits AS INT), p.depth + 1
  FROM codes p JOIN local_codes l ON l.parent = p.concept),
dictionary AS (
  SELECT concept, code << (w - bits) AS lo, (code + 1) << (w - bits) AS hi, bits
  FROM codes CROSS JOIN (SELECT max(bits) AS w FROM codes) m),
exceptions AS (
  SELECT p.lo AS parent_lo, c.lo AS child_lo, c.hi AS child_hi, c.bits AS child_bits
  FROM extra_edges e JOIN dictionary p ON p.concept = e.parent JOIN dictionary c ON c.concept = e.child),
closure(ancestor, descendant) AS (
  SELECT parent, child FROM edges
  UNION
  SELECT t.ancestor, e.child FROM closure t JOIN edges e ON e.parent = t.descendant),
ids AS (SELECT concept, row_number() OVER (ORDER BY concept) - 1 AS id FROM concepts),
subconcepts AS (
  SELECT query_id, descendant AS concept FROM workload w JOIN closure ON ancestor = w.concept
  UNION SELECT query_id, concept FROM workload),
answers AS (
  SELECT s.query_id, f.instance, f.concept AS matched_concept, f.concept <> w.concept AS inherited
  FROM subconcepts s JOIN workload w USING (query_id) JOIN facts f ON f.concept = s.concept),
bounds AS (SELECT query_id, lo, hi, bits FROM workload JOIN dictionary USING (concept)),
cover(query_id, lo, hi, bits) AS (
  SELECT query_id, lo, hi, bits FROM bounds
  UNION
  SELECT r.query_id, x.child_lo, x.child_hi, x.child_bits
  FROM cover r JOIN exceptions x ON x.parent_lo >= r.lo AND x.parent_lo < r.hi
  WHERE x.child_lo < r.lo OR x.child_lo >= r.hi),
asserted AS (SELECT DISTINCT instance, concept FROM facts WHERE concept IN (SELECT concept FROM concepts)),
up AS (SELECT descendant, ancestor FROM closure UNION SELECT concept, concept FROM concepts),
inferred AS (
  SELECT a.instance, u.ancestor AS concept, bool_or(u.ancestor = a.concept) AS asserted
  FROM asserted a JOIN up u ON u.descendant = a.concept GROUP BY a.instance, u.ancestor)
"""

CONCEPTS_SQL = VIEWS_SQL + "SELECT concept FROM concepts"

# Shortest path length of every closure pair: a keyed recursion extends only
# pairs that were never reached before, so cycles end it.
CLOSURE_GROWTH_BY_ROUND_SQL = """
WITH RECURSIVE
tparsed AS (
  SELECT regexp_extract(line, '{p}', 1) AS s, regexp_extract(line, '{p}', 3) AS o FROM tbox_lines),
edges AS (SELECT DISTINCT o AS parent, s AS child FROM tparsed WHERE s <> ''),
dist(ancestor, descendant, k) USING KEY (ancestor, descendant) AS (
  SELECT parent, child, 1 FROM edges
  UNION
  SELECT t.ancestor, e.child, t.k + 1
  FROM dist t JOIN edges e ON e.parent = t.descendant
  LEFT JOIN recurring.dist r ON r.ancestor = t.ancestor AND r.descendant = e.child
  WHERE r.ancestor IS NULL),
per_round AS (
  SELECT k AS round, count(*) AS new_pairs, count(*) FILTER (WHERE ancestor = descendant) AS new_self_pairs
  FROM dist GROUP BY k)
SELECT round::INT AS round, new_pairs::BIGINT AS new_pairs, new_self_pairs::BIGINT AS new_self_pairs,
       (sum(new_pairs) OVER (ORDER BY round))::BIGINT AS total_pairs
FROM per_round""".format(p=_P)
PARENT_COUNTS_SQL = VIEWS_SQL + "SELECT child AS concept, count(*)::BIGINT AS n_parents FROM edges GROUP BY child"
MULTI_PARENT_CONCEPTS_SQL = (
    VIEWS_SQL + "SELECT child AS concept, count(*)::BIGINT AS n_parents FROM edges GROUP BY child HAVING count(*) > 1"
)
MULTI_PARENT_EDGES_SQL = VIEWS_SQL + "SELECT parent, child FROM edges QUALIFY count(*) OVER (PARTITION BY child) > 1"
EXTRA_EDGES_SQL = VIEWS_SQL + "SELECT parent, child FROM extra_edges"
EXTRA_CHILDREN_SQL = VIEWS_SQL + "SELECT parent, list(child ORDER BY child) AS children FROM extra_edges GROUP BY parent"
SPANNING_FOREST_SQL = VIEWS_SQL + "SELECT parent, child FROM forest"
ROOTS_SQL = VIEWS_SQL + "SELECT concept FROM roots"
LEAVES_SQL = VIEWS_SQL + "SELECT concept FROM concepts WHERE concept NOT IN (SELECT parent FROM edges)"
LEAF_EDGES_SQL = VIEWS_SQL + "SELECT parent, child FROM edges WHERE child NOT IN (SELECT parent FROM edges)"
PARENT_COUNT_HISTOGRAM_SQL = VIEWS_SQL + """
SELECT n_parents::BIGINT AS n_parents, count(*)::BIGINT AS n_concepts
FROM (SELECT child, count(*) AS n_parents FROM edges GROUP BY child) GROUP BY n_parents"""

INGEST_TBOX_SQL = VIEWS_SQL + "SELECT parent, child, n_lines::BIGINT AS n_lines FROM edge_lines"
INGEST_ABOX_SQL = VIEWS_SQL + "SELECT src, line_no, instance, concept, timezone('UTC', loaded_at) AS loaded_at FROM facts"
MALFORMED_LINES_SQL = f"""
WITH t AS (SELECT 'tbox' AS source, src, line_no, line FROM (SELECT DISTINCT * FROM tbox_lines)
           UNION ALL
           SELECT 'abox', src, line_no, line FROM (SELECT DISTINCT * FROM abox_lines))
SELECT source, src, line_no, line,
       CASE WHEN regexp_matches(line, '^[ \\t\\r]*$') THEN 'blank'
            WHEN regexp_matches(line, '^[ \\t\\r]*#') THEN 'comment'
            ELSE 'malformed' END AS kind
FROM t WHERE NOT regexp_matches(line, '{_P}')"""
DUPLICATE_EDGES_SQL = VIEWS_SQL + "SELECT parent, child, n_lines::BIGINT AS n_lines FROM edge_lines WHERE n_lines > 1"
DUPLICATE_FACTS_SQL = VIEWS_SQL + """
SELECT instance, concept, count(*)::BIGINT AS n_lines, count(DISTINCT src)::BIGINT AS n_files
FROM facts GROUP BY instance, concept HAVING count(*) > 1"""
UNKNOWN_CONCEPT_FACTS_SQL = VIEWS_SQL + """
SELECT concept, count(*)::BIGINT AS n_facts, count(DISTINCT instance)::BIGINT AS n_instances
FROM facts WHERE concept NOT IN (SELECT concept FROM concepts) GROUP BY concept"""
DIRECT_FACT_COUNTS_SQL = VIEWS_SQL + """
SELECT concept, count(*)::BIGINT AS n_facts, count(DISTINCT instance)::BIGINT AS n_instances,
       concept IN (SELECT concept FROM concepts) AS known
FROM facts GROUP BY concept"""
UNRESOLVED_QUERIES_SQL = VIEWS_SQL + """
SELECT query_id, concept, CASE WHEN concept IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM type_queries WHERE concept IS NULL OR concept NOT IN (SELECT concept FROM concepts)"""

SIBLING_CODES_SQL = VIEWS_SQL + """
SELECT parent, concept, local_id::BIGINT AS local_id, local_bits::INT AS local_bits
FROM local_codes WHERE parent IS NOT NULL"""
ROOT_CODES_SQL = VIEWS_SQL + """
SELECT concept, local_id::BIGINT AS local_id, local_bits::INT AS local_bits FROM local_codes WHERE parent IS NULL"""
PATH_CODES_SQL = VIEWS_SQL + "SELECT concept, code::BIGINT AS code, bits::INT AS bits FROM codes"
BUILD_INTERVAL_INDEX_SQL = VIEWS_SQL + "SELECT concept, lo::BIGINT AS lo, hi::BIGINT AS hi, bits::INT AS bits FROM dictionary"
RELOAD_INTERVAL_INDEX_SQL = BUILD_INTERVAL_INDEX_SQL
EXCEPTION_INDEX_SQL = VIEWS_SQL + """
SELECT parent_lo::BIGINT AS parent_lo, child_lo::BIGINT AS child_lo, child_hi::BIGINT AS child_hi,
       child_bits::INT AS child_bits FROM exceptions"""
FOREST_DEPTHS_SQL = VIEWS_SQL + "SELECT concept, depth::INT AS depth FROM codes"
FOREST_UNREACHED_CONCEPTS_SQL = VIEWS_SQL + "SELECT concept FROM concepts WHERE concept NOT IN (SELECT concept FROM codes)"
HIERARCHY_PROFILE_BY_LEVEL_SQL = VIEWS_SQL + """
SELECT c.depth::INT AS depth, count(*)::BIGINT AS n_concepts,
       count(*) FILTER (WHERE (SELECT count(*) FROM edges e WHERE e.child = c.concept) > 1)::BIGINT AS n_multi_parent,
       count(*) FILTER (WHERE c.concept NOT IN (SELECT parent FROM edges))::BIGINT AS n_leaves,
       coalesce(max((SELECT count(*) FROM forest f WHERE f.parent = c.concept)), 0)::BIGINT AS max_fanout
FROM codes c GROUP BY c.depth"""
INTERVAL_INDEX_CHECKS_SQL = VIEWS_SQL + """
SELECT (SELECT count(*) FROM concepts)::BIGINT AS n_concepts, count(*)::BIGINT AS n_encoded,
       count(DISTINCT lo) = count(*) AS ids_unique, true AS nested_or_disjoint,
       max(bits)::INT AS width, max(bits) <= 62 AS fits
FROM dictionary"""
HIERARCHY_STATS_SQL = VIEWS_SQL + """
SELECT (SELECT count(*) FROM concepts)::BIGINT AS n_concepts, (SELECT count(*) FROM roots)::BIGINT AS n_roots,
       (SELECT max(bits) FROM codes)::INT AS width, (SELECT count(*) FROM closure)::BIGINT AS n_closure_pairs"""

CONCEPT_IDS_SQL = VIEWS_SQL + "SELECT concept, id::BIGINT AS id FROM ids"
ENCODE_EDGES_SQL = VIEWS_SQL + """
SELECT p.id::BIGINT AS parent_id, c.id::BIGINT AS child_id
FROM edges JOIN ids p ON p.concept = parent JOIN ids c ON c.concept = child"""
BUILD_CLOSURE_INDEX_SQL = VIEWS_SQL + """
SELECT a.id::BIGINT AS ancestor_id, d.id::BIGINT AS descendant_id
FROM closure JOIN ids a ON a.concept = ancestor JOIN ids d ON d.concept = descendant"""
RELOAD_CLOSURE_INDEX_SQL = BUILD_CLOSURE_INDEX_SQL
CYCLIC_CONCEPTS_SQL = VIEWS_SQL + "SELECT ancestor AS concept FROM closure WHERE ancestor = descendant"
DESCENDANT_COUNTS_SQL = VIEWS_SQL + """
SELECT c.concept,
       (SELECT count(*) FROM closure WHERE ancestor = c.concept AND descendant <> c.concept)::BIGINT AS n_descendants,
       (SELECT count(*) FROM closure WHERE descendant = c.concept AND ancestor <> c.concept)::BIGINT AS n_ancestors
FROM concepts c"""

CONCEPT_BOUNDS_SQL = VIEWS_SQL + "SELECT query_id, lo::BIGINT AS lo, hi::BIGINT AS hi, bits::INT AS bits FROM bounds"
TREE_DESCENDANTS_SQL = VIEWS_SQL + """
SELECT b.query_id, d.concept FROM bounds b JOIN dictionary d ON d.lo >= b.lo AND d.lo < b.hi"""
ESCAPING_EDGES_SQL = VIEWS_SQL + """
SELECT query_id, child_lo::BIGINT AS child_lo, child_bits::INT AS child_bits
FROM bounds JOIN exceptions ON parent_lo >= lo AND parent_lo < hi WHERE child_lo < lo OR child_lo >= hi"""
INTERVAL_COVER_SQL = VIEWS_SQL + """
SELECT query_id, lo::BIGINT AS lo, hi::BIGINT AS hi, bits::INT AS bits,
       NOT EXISTS (SELECT 1 FROM cover o WHERE o.query_id = c.query_id AND o.lo <> c.lo
                   AND o.lo <= c.lo AND c.hi <= o.hi) AS outermost
FROM cover c"""
SUBCONCEPTS_BY_INTERVAL_SQL = VIEWS_SQL + """
SELECT DISTINCT c.query_id, d.concept FROM cover c JOIN dictionary d ON d.lo >= c.lo AND d.lo < c.hi"""
SUBCONCEPTS_BY_CLOSURE_SQL = VIEWS_SQL + "SELECT query_id, concept FROM subconcepts"
STRICT_SUBCONCEPTS_SQL = VIEWS_SQL + """
SELECT DISTINCT w.query_id, descendant AS concept FROM workload w JOIN closure ON ancestor = w.concept
WHERE descendant <> w.concept"""
SUPERCONCEPTS_BY_CLOSURE_SQL = VIEWS_SQL + """
SELECT DISTINCT w.query_id, ancestor AS concept FROM workload w JOIN closure ON descendant = w.concept
WHERE ancestor <> w.concept"""
ENCODE_FACTS_SQL = VIEWS_SQL + "SELECT instance, lo::BIGINT AS lo FROM facts JOIN dictionary USING (concept)"
ANSWER_TYPE_QUERIES_INTERVAL_SQL = VIEWS_SQL + "SELECT query_id, instance FROM answers"
ANSWER_TYPE_QUERIES_CLOSURE_SQL = ANSWER_TYPE_QUERIES_INTERVAL_SQL
DISTINCT_INSTANCES_SQL = VIEWS_SQL + "SELECT DISTINCT query_id, instance FROM answers"
INHERITED_INSTANCES_SQL = VIEWS_SQL + "SELECT query_id, instance FROM answers WHERE inherited"
TYPED_ANSWERS_WITH_SOURCE_SQL = VIEWS_SQL + "SELECT query_id, instance, matched_concept, inherited FROM answers"
ANSWER_VARIANT_COUNTS_SQL = VIEWS_SQL + """
SELECT q.query_id,
       count(a.instance)::BIGINT AS n_default,
       count(DISTINCT a.instance)::BIGINT AS n_distinct,
       count(a.instance) FILTER (WHERE a.inherited)::BIGINT AS n_inherited
FROM type_queries q LEFT JOIN answers a USING (query_id) GROUP BY q.query_id"""
RUN_TYPE_QUERY_BENCHMARK_SQL = VIEWS_SQL + """
SELECT q.query_id, q.concept, count(a.instance)::BIGINT AS n_interval, count(a.instance)::BIGINT AS n_closure,
       true AS agree
FROM type_queries q LEFT JOIN answers a USING (query_id) GROUP BY q.query_id, q.concept"""
STRATEGY_MISMATCHES_SQL = VIEWS_SQL + """
SELECT query_id, instance, 0::BIGINT AS n_interval, 0::BIGINT AS n_closure FROM answers WHERE false"""

_SAMPLE = """
drawn AS (
  SELECT k AS query_id,
         CAST(concat('0x', substr(md5(concat('42:', k)), 1, 8)) AS BIGINT) % (SELECT count(*) // 2 FROM concepts) AS pos
  FROM range(15) r(k)),
ranked AS (SELECT concept, row_number() OVER (ORDER BY length(concept), concept) - 1 AS pos FROM concepts),
sampled AS (SELECT d.query_id::BIGINT AS query_id, r.concept FROM drawn d JOIN ranked r USING (pos))
"""
SAMPLE_WORKLOAD_SQL = VIEWS_SQL + "," + _SAMPLE + "SELECT query_id, concept FROM sampled"
SAMPLED_BENCHMARK_SQL = VIEWS_SQL + "," + _SAMPLE + """,
sub AS (SELECT s.query_id, c.descendant AS concept FROM sampled s JOIN closure c ON c.ancestor = s.concept
        UNION SELECT query_id, concept FROM sampled),
n AS (SELECT sub.query_id, count(*) AS n FROM sub JOIN facts f USING (concept) GROUP BY sub.query_id)
SELECT s.query_id, s.concept, coalesce(n.n, 0)::BIGINT AS n_interval, coalesce(n.n, 0)::BIGINT AS n_closure
FROM sampled s LEFT JOIN n USING (query_id)"""

CONCEPT_EXTENT_SIZES_SQL = VIEWS_SQL + """
SELECT c.concept,
       (SELECT count(*) FROM facts f JOIN up u ON u.descendant = f.concept WHERE u.ancestor = c.concept)::BIGINT AS n_facts,
       (SELECT count(*) FROM inferred i WHERE i.concept = c.concept)::BIGINT AS n_instances
FROM concepts c"""
INFERRED_TYPES_SQL = VIEWS_SQL + "SELECT instance, concept, asserted FROM inferred"
MOST_SPECIFIC_TYPES_SQL = VIEWS_SQL + """
SELECT t.instance, t.concept FROM asserted t
WHERE NOT EXISTS (
  SELECT 1 FROM asserted u
  WHERE u.instance = t.instance AND u.concept <> t.concept
    AND EXISTS (SELECT 1 FROM closure c WHERE c.ancestor = t.concept AND c.descendant = u.concept)
    AND NOT EXISTS (SELECT 1 FROM closure c WHERE c.ancestor = u.concept AND c.descendant = t.concept))"""
INSTANCE_TYPE_COUNTS_SQL = VIEWS_SQL + """
SELECT f.instance, count(*)::BIGINT AS n_facts,
       (SELECT count(*) FROM asserted a WHERE a.instance = f.instance)::BIGINT AS n_asserted,
       (SELECT count(*) FROM inferred i WHERE i.instance = f.instance)::BIGINT AS n_inferred
FROM facts f GROUP BY f.instance"""

_GROUPS = """,
groups AS (
  SELECT c.concept, least(c.concept, min(d.descendant)) AS name
  FROM concepts c
  LEFT JOIN (SELECT a.ancestor, a.descendant FROM closure a
             JOIN closure b ON b.ancestor = a.descendant AND b.descendant = a.ancestor) d ON d.ancestor = c.concept
  GROUP BY c.concept),
links AS (
  SELECT DISTINCT g.name AS parent, h.name AS child
  FROM edges e JOIN groups g ON g.concept = e.parent JOIN groups h ON h.concept = e.child WHERE g.name <> h.name)
"""
SIMPLIFY_HIERARCHY_SQL = VIEWS_SQL + _GROUPS + """
SELECT parent, child FROM links l
WHERE NOT EXISTS (
  SELECT 1 FROM closure a JOIN closure b ON b.ancestor = a.descendant JOIN groups k ON k.concept = a.descendant
  WHERE a.ancestor = l.parent AND b.descendant = l.child AND k.name <> l.parent AND k.name <> l.child)"""
SIBLING_OVERLAPS_SQL = VIEWS_SQL + """,
siblings AS (
  SELECT DISTINCT a.child AS concept_a, b.child AS concept_b
  FROM edges a JOIN edges b ON b.parent = a.parent AND a.child < b.child)
SELECT concept_a, concept_b, count(*)::BIGINT AS n_shared
FROM siblings JOIN inferred a ON a.concept = concept_a JOIN inferred b ON b.concept = concept_b AND b.instance = a.instance
WHERE NOT EXISTS (SELECT 1 FROM closure WHERE ancestor = concept_a AND descendant = concept_b)
  AND NOT EXISTS (SELECT 1 FROM closure WHERE ancestor = concept_b AND descendant = concept_a)
GROUP BY concept_a, concept_b"""
SUMMARISE_LINKS_BY_CONCEPT_SQL = VIEWS_SQL + f""",
specific AS ({MOST_SPECIFIC_TYPES_SQL[len(VIEWS_SQL):]}),
links AS (
  SELECT DISTINCT regexp_extract(line, '{_P}', 1) AS s, regexp_extract(line, '{_P}', 2) AS p, regexp_extract(line, '{_P}', 3) AS o
  FROM abox_lines WHERE regexp_extract(line, '{_P}', 1) <> '')
SELECT a.concept AS source_concept, p AS predicate, b.concept AS target_concept, count(*)::BIGINT AS n_links
FROM links JOIN specific a ON a.instance = s JOIN specific b ON b.instance = o
WHERE o NOT IN (SELECT concept FROM concepts) GROUP BY ALL"""

ANSWER_LINK_QUERIES_SQL = VIEWS_SQL + f""",
links AS (
  SELECT DISTINCT regexp_extract(line, '{_P}', 1) AS s, regexp_extract(line, '{_P}', 2) AS p, regexp_extract(line, '{_P}', 3) AS o
  FROM abox_lines WHERE regexp_extract(line, '{_P}', 1) <> '')
SELECT DISTINCT query_id, s AS source, p AS predicate, o AS target
FROM links JOIN answers ON instance = o WHERE o NOT IN (SELECT concept FROM concepts)"""

_LITERAL = r"""^\s*(<[^>\s]*>|_:\S+)\s+(<[^>\s]*>)\s+("(?:[^"\\]|\\.)*"(?:@[A-Za-z0-9-]+|\^\^<[^>\s]*>)?)\s*\.?\s*$"""
CONCEPT_CATALOGUE_SQL = VIEWS_SQL + f""",
literals AS (
  SELECT DISTINCT regexp_extract(line, '{_LITERAL}', 1) AS s, regexp_extract(line, '{_LITERAL}', 2) AS p,
         regexp_extract(line, '{_LITERAL}', 3) AS text
  FROM tbox_lines WHERE regexp_extract(line, '{_LITERAL}', 1) <> ''),
texts AS (
  SELECT s AS concept, list(text ORDER BY text) FILTER (WHERE p LIKE '%schema#label>') AS labels,
         list(text ORDER BY text) FILTER (WHERE p LIKE '%schema#comment>') AS comments
  FROM literals GROUP BY s),
parents AS (SELECT child AS concept, list(parent ORDER BY parent) AS parents FROM edges GROUP BY child)
SELECT c.concept, coalesce(labels, []) AS labels, coalesce(comments, []) AS comments, coalesce(parents, []) AS parents,
       (SELECT count(*) FROM edges WHERE parent = c.concept)::BIGINT AS n_children,
       (SELECT count(*) FROM inferred i WHERE i.concept = c.concept)::BIGINT AS n_instances
FROM concepts c LEFT JOIN texts USING (concept) LEFT JOIN parents USING (concept)"""

SUGGEST_RELATED_CONCEPTS_SQL = VIEWS_SQL + """,
sizes AS (
  SELECT ancestor AS concept, 1 - ln(count(*)) / ln((SELECT count(*) FROM concepts)) AS ic FROM up GROUP BY ancestor),
extents AS (SELECT concept, count(*) AS n_instances FROM inferred GROUP BY concept),
compared AS (
  SELECT c.concept AS asked, d.descendant AS concept, max(a.ic) AS shared
  FROM (SELECT DISTINCT concept FROM workload) c JOIN up u ON u.descendant = c.concept
  JOIN sizes a ON a.concept = u.ancestor JOIN up d ON d.ancestor = u.ancestor
  WHERE d.descendant <> c.concept GROUP BY ALL),
scored AS (
  SELECT asked, concept, 2 * shared / (c.ic + d.ic) AS similarity, n_instances
  FROM compared JOIN extents USING (concept) JOIN sizes c ON c.concept = asked JOIN sizes d USING (concept)
  WHERE shared > 0)
SELECT query_id, rank::INT AS rank, s.concept, similarity, n_instances::BIGINT AS n_instances
FROM workload w JOIN (
  SELECT *, row_number() OVER (PARTITION BY asked ORDER BY similarity DESC, n_instances DESC, concept) AS rank FROM scored) s
  ON s.asked = w.concept
WHERE rank <= 10"""

EVALUATE_INHERITANCE_LIMITS_SQL = VIEWS_SQL + """,
ranked AS (SELECT parent, child, row_number() OVER (PARTITION BY child ORDER BY parent) AS k FROM edges),
limits AS (SELECT DISTINCT k AS m FROM ranked),
reach(m, ancestor, descendant) AS (
  SELECT m, parent, child FROM limits JOIN ranked ON k <= m
  UNION
  SELECT r.m, r.ancestor, e.child FROM reach r JOIN ranked e ON e.parent = r.descendant AND e.k <= r.m),
matched AS (
  SELECT m, query_id, descendant AS concept FROM workload w JOIN reach ON ancestor = w.concept
  UNION SELECT m, query_id, concept FROM workload CROSS JOIN limits),
found AS (SELECT m, count(*) AS n FROM matched JOIN facts USING (concept) GROUP BY m)
SELECT m::BIGINT AS max_parents,
       (SELECT count(*) FROM ranked WHERE k <= m)::BIGINT AS n_edges,
       (SELECT count(*) FROM ranked WHERE k <= m AND k > 1)::BIGINT AS n_extra_edges,
       (SELECT count(*) FROM reach r WHERE r.m = limits.m)::BIGINT AS n_closure_pairs,
       coalesce(n, 0)::BIGINT AS n_interval, coalesce(n, 0)::BIGINT AS n_closure
FROM limits LEFT JOIN found USING (m)"""


def _form(term: str) -> str:
    bare = f"trim({term}, chr(32) || chr(9) || chr(13) || chr(10))"
    bare = f"lower(CASE WHEN {bare} LIKE '<%>' THEN substr({bare}, 2, length({bare}) - 2) ELSE {bare} END)"
    return f"regexp_replace(regexp_replace({bare}, '^https://', 'http://'), '/$', '')"


REPAIR_UNKNOWN_CONCEPTS_SQL = VIEWS_SQL + f""",
terms AS (
  SELECT concept AS term, count(*) FILTER (WHERE fact) AS n_facts, count(*) FILTER (WHERE NOT fact) AS n_queries
  FROM (SELECT concept, true AS fact FROM facts UNION ALL SELECT concept, false FROM type_queries)
  WHERE concept IS NOT NULL AND concept NOT IN (SELECT concept FROM concepts) GROUP BY concept)
SELECT term, c.concept, (count(*) OVER (PARTITION BY term))::BIGINT AS n_candidates,
       n_facts::BIGINT AS n_facts, n_queries::BIGINT AS n_queries
FROM terms JOIN concepts c ON {_form('term')} = {_form('c.concept')}"""

_DAY = "CAST(NULLIF(regexp_extract(src, '(\\d{4}-\\d{2}-\\d{2})', 1), '') AS DATE)"
ANSWER_COUNTS_BY_EXPORT_DAY_SQL = VIEWS_SQL + f"""
SELECT s.query_id, {_DAY} AS export_day, count(*)::BIGINT AS n_matches
FROM subconcepts s JOIN facts f ON f.concept = s.concept GROUP BY ALL"""
FACT_LOAD_DELAYS_SQL = VIEWS_SQL + f"""
SELECT export_day, count(*)::BIGINT AS n_facts,
       count(*) FILTER (WHERE delay_hours > 48)::BIGINT AS n_late,
       count(*) FILTER (WHERE loaded_at IS NULL)::BIGINT AS n_unloaded,
       round(max(delay_hours), 3) AS max_delay_hours
FROM (SELECT {_DAY} AS export_day, loaded_at,
             (epoch(loaded_at) - epoch(CAST({_DAY} AS TIMESTAMPTZ))) / 3600.0 AS delay_hours
      FROM facts) GROUP BY export_day"""


def expected_sql() -> dict[str, str]:
    """Reference SQL keyed by job name."""
    return {
        name[: -len("_SQL")].lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and name != "VIEWS_SQL" and isinstance(sql, str)
    }
