"""DuckDB SQL stating what the graph jobs return, used to test them.

The tables are views named ``papers``, ``dump_files`` and ``json_fragments``.
Each constant computes the result of the job of the same name in
``citeweave.plans.jobs``; ``ORACLE_SQL`` maps job names to them.
"""

from __future__ import annotations


def _hash(x: str) -> str:
    # The 32-bit Java string hash over UTF-16 code units (astral code points
    # as surrogate pairs), signed, as bigint.
    return (
        f"(CASE WHEN {x} = '' THEN 0 ELSE (list_reduce(list_prepend(0::BIGINT, flatten("
        f"list_transform(string_split({x}, ''), lambda c: CASE WHEN unicode(c) < 65536 "
        f"THEN [unicode(c)::BIGINT] ELSE [55296 + ((unicode(c) - 65536) >> 10), "
        f"56320 + ((unicode(c) - 65536) & 1023)] END))), lambda h, c: (h * 31 + c) % 4294967296)"
        f" + 2147483648) % 4294967296 - 2147483648 END)"
    )


# Shared definitions: paper rows with an id, distinct ids, references, closed
# edges, one attribute row per vertex, degrees.
_BASE = f"""
p AS (SELECT * FROM papers WHERE id IS NOT NULL),
ids AS (SELECT paper_id, {_hash('paper_id')} AS vertex_id FROM (SELECT DISTINCT id AS paper_id FROM p)),
refs AS (SELECT {_hash('id')} AS src, ref FROM (SELECT id, unnest("references") AS ref FROM p) WHERE ref IS NOT NULL),
closed AS (SELECT refs.src, ids.vertex_id AS dst, 'cites' AS relationship FROM refs JOIN ids ON refs.ref = ids.paper_id),
vt AS (
  SELECT id, paper_id, title, year FROM (
    SELECT {_hash('id')} AS id, id AS paper_id, title, year,
           row_number() OVER (PARTITION BY {_hash('id')}
                              ORDER BY id, title IS NULL, title, year IS NULL, year) AS rn
    FROM p) WHERE rn = 1),
deg AS (SELECT id, count(*) AS degree FROM (SELECT src AS id FROM closed UNION ALL SELECT dst FROM closed) GROUP BY id)
"""

# Weak components of a graph over views v(id) and e(src, dst): labels move to
# the lowest id along undirected edges until nothing changes.
_CC = """
und AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
cc(id, component) USING KEY (id) AS (
  SELECT id, id FROM v
  UNION ALL
  SELECT u.b, min(c.component)
  FROM cc c JOIN und u ON u.a = c.id JOIN recurring.cc r ON r.id = u.b
  WHERE c.component < r.component GROUP BY u.b)
"""

_CLOSED_CC = f"WITH RECURSIVE {_BASE}, v AS (SELECT id FROM vt), e AS (SELECT src, dst FROM closed), {_CC}"
_SIZES = "sizes AS (SELECT component, count(*) AS size FROM cc GROUP BY component)"
_MEMBERS = (
    "members AS (SELECT cc.id, cc.component FROM cc JOIN deg ON deg.id = cc.id "
    "JOIN sizes ON sizes.component = cc.component WHERE deg.degree > 0 AND sizes.size >= {min_size})"
)

VERTEX_IDS_SQL = f"WITH {_BASE} SELECT paper_id, vertex_id FROM ids"
PAPER_VERTICES_SQL = f"WITH {_BASE} SELECT {_hash('id')} AS id, id AS paper_id, title, year FROM p"
ALL_EDGES_SQL = f"WITH {_BASE} SELECT src, {_hash('ref')} AS dst, 'cites' AS relationship FROM refs"
CITATION_EDGES_SQL = f"WITH {_BASE} SELECT src, dst, relationship FROM closed"
RESTRICT_EDGES_SQL = f"""WITH {_BASE},
open_edges AS (SELECT src, {_hash('ref')} AS dst FROM refs),
vid AS (SELECT DISTINCT vertex_id FROM ids)
SELECT src, dst, 'cites' AS relationship FROM open_edges
WHERE src IN (SELECT vertex_id FROM vid) AND dst IN (SELECT vertex_id FROM vid)"""
ASSEMBLE_GRAPH_SQL = f"""WITH {_BASE},
ends AS (SELECT src AS id FROM refs UNION SELECT {_hash('ref')} FROM refs UNION SELECT id FROM vt)
SELECT ends.id, vt.paper_id, vt.title, vt.year FROM ends LEFT JOIN vt ON vt.id = ends.id"""
VALID_IDS_SQL = f"WITH {_BASE} SELECT vertex_id, list_sort(list(paper_id)) AS paper_ids FROM ids GROUP BY vertex_id"
ID_COLLISIONS_SQL = f"""WITH {_BASE} SELECT vertex_id, list_sort(list(paper_id)) AS paper_ids
FROM ids GROUP BY vertex_id HAVING count(*) >= 2"""
DEGREES_SQL = f"WITH {_BASE} SELECT id, degree FROM deg"
DEDUP_EDGES_SQL = f"WITH {_BASE} SELECT DISTINCT src, dst, relationship FROM closed"
GRAPH_SUMMARY_SQL = f"""WITH {_BASE} SELECT (SELECT count(*) FROM papers) AS papers,
(SELECT count(*) FROM vt) AS vertices, (SELECT count(*) FROM closed) AS edges"""
WELL_LINKED_PAPERS_SQL = f"""WITH {_BASE}
SELECT vt.id, vt.paper_id, vt.title, vt.year, deg.degree FROM vt JOIN deg ON deg.id = vt.id WHERE deg.degree >= 3"""
MIN_DEGREE_SUBGRAPH_SQL = f"""WITH {_BASE}
SELECT vt.id, vt.paper_id, vt.title, vt.year, coalesce(deg.degree, 0) AS degree FROM vt LEFT JOIN deg ON deg.id = vt.id"""
BUILD_WHOLE_SQL = f"""WITH {_BASE} SELECT 0 AS min_degree, (SELECT count(*) FROM papers) AS papers,
(SELECT count(*) FROM vt) AS vertices, (SELECT count(*) FROM closed) AS edges"""
SELF_CITATIONS_SQL = f"WITH {_BASE} SELECT src AS id, count(*) AS n_loops FROM closed WHERE src = dst GROUP BY src"
ISOLATED_VERTICES_SQL = f"""WITH {_BASE} SELECT id, paper_id, title, year FROM vt
WHERE id NOT IN (SELECT src FROM closed UNION SELECT dst FROM closed)"""
DEGREE_HISTOGRAM_SQL = f"""WITH {_BASE} SELECT coalesce(deg.degree, 0) AS degree, count(*) AS n_vertices
FROM vt LEFT JOIN deg ON deg.id = vt.id GROUP BY 1"""
GRAPH_FROM_EDGES_SQL = f"""WITH {_BASE} SELECT id, NULL::VARCHAR AS paper_id, NULL::VARCHAR AS title, NULL::BIGINT AS year
FROM (SELECT src AS id FROM closed UNION SELECT dst FROM closed)"""
_YEAR_EDGES = """year_edges AS (
  SELECT s.year AS src_group, d.year AS dst_group FROM closed
  JOIN vt s ON s.id = closed.src JOIN vt d ON d.id = closed.dst
  WHERE s.year IS NOT NULL AND d.year IS NOT NULL AND s.year <> d.year)"""
CONTRACT_EDGES_SQL = f"""WITH {_BASE}, {_YEAR_EDGES}
SELECT src_group, dst_group, 'inter-component' AS relationship FROM year_edges"""
GRAPH_FROM_YEAR_CONTRACTION_SQL = f"""WITH {_BASE}, {_YEAR_EDGES}
SELECT src_group AS id FROM year_edges UNION SELECT dst_group FROM year_edges"""
LABELLED_VERTICES_SQL = f"WITH {_BASE} SELECT id, paper_id, title, year FROM vt WHERE paper_id IS NOT NULL AND title IS NOT NULL"
_CLEAN = "regexp_replace({t}, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]', '', 'g')"
SANITIZED_TITLES_SQL = f"""WITH {_BASE} SELECT id, title, {_CLEAN.format(t='title')} AS clean_title
FROM vt WHERE title IS NOT NULL"""
STYLED_VERTICES_SQL = f"""WITH {_BASE} SELECT id, 'red' AS color, 10::INTEGER AS size FROM vt
WHERE paper_id IS NOT NULL AND title IS NOT NULL"""
TITLED_EDGES_SQL = f"""WITH {_BASE}
SELECT {_CLEAN.format(t='s.title')} AS source, {_CLEAN.format(t='d.title')} AS target FROM closed
JOIN vt s ON s.id = closed.src JOIN vt d ON d.id = closed.dst
WHERE s.title IS NOT NULL AND d.title IS NOT NULL"""
PAPER_CORE_SQL = 'SELECT id, title, year, "references" FROM papers'
PAPER_METADATA_SQL = """SELECT id, title, doi, keywords, n_citation, year, issn, url, abstract, authors,
doc_type, v12_authors, "references", v12_id FROM papers"""
REFERENCE_RESOLUTION_SQL = f"""WITH {_BASE},
rows AS (SELECT row_number() OVER () AS rk, id, "references" AS refs FROM p),
present AS (SELECT rk, count(*) AS n FROM (SELECT rk, unnest(refs) AS r FROM rows) x
            WHERE r IN (SELECT paper_id FROM ids) GROUP BY rk)
SELECT id,
  coalesce(len(list_filter(refs, lambda x: x IS NOT NULL)), 0)::BIGINT AS n_refs,
  coalesce(len(list_distinct(list_filter(refs, lambda x: x IS NOT NULL))), 0)::BIGINT AS n_distinct,
  coalesce(present.n, 0)::BIGINT AS n_present,
  coalesce(len(list_filter(refs, lambda x: x = id)), 0)::BIGINT AS n_self,
  refs IS NULL AS null_list
FROM rows LEFT JOIN present USING (rk)"""
DUPLICATE_PAPER_RECORDS_SQL = """SELECT id, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct, max(n_citation) AS max_n_citation
FROM (SELECT * , count(*) AS c FROM papers WHERE id IS NOT NULL GROUP BY ALL) GROUP BY id HAVING sum(c) >= 2"""
CONNECTED_COMPONENTS_SQL = f"{_CLOSED_CC} SELECT id, component FROM cc"
COMPONENT_SIZES_SQL = f"{_CLOSED_CC}, {_SIZES} SELECT component, size FROM sizes"
COMPONENT_SIZE_HISTOGRAM_SQL = f"{_CLOSED_CC}, {_SIZES} SELECT size, count(*) AS n_components FROM sizes GROUP BY size"
TOP_COMPONENTS_SQL = f"""{_CLOSED_CC}, {_SIZES}
SELECT (row_number() OVER (ORDER BY size DESC, component))::INTEGER AS rank, component, size
FROM sizes ORDER BY size DESC, component LIMIT 10"""
LARGE_COMPONENTS_SQL = f"{_CLOSED_CC}, {_SIZES} SELECT component, size FROM sizes WHERE size >= 50"
LARGE_COMPONENT_COUNT_SQL = f"{_CLOSED_CC}, {_SIZES} SELECT count(*) AS n_components FROM sizes WHERE size >= 50"
COMPONENT_MEMBERS_SQL = f"{_CLOSED_CC}, {_SIZES}, {_MEMBERS.format(min_size=50)} SELECT id, component FROM members"
COMPONENT_PAPERS_SQL = f"""{_CLOSED_CC}, {_SIZES}, {_MEMBERS.format(min_size=50)}
SELECT component, list_sort(list(DISTINCT paper_id)) AS papers FROM members JOIN ids ON ids.vertex_id = members.id
GROUP BY component"""
BUILD_COMPONENTS_SQL = f"""{_CLOSED_CC}, {_SIZES}, {_MEMBERS.format(min_size=50)},
groups AS (SELECT component, list_sort(list(DISTINCT paper_id)) AS papers FROM members
           JOIN ids ON ids.vertex_id = members.id GROUP BY component)
SELECT sizes.component, sizes.size, coalesce(groups.papers, []::VARCHAR[]) AS papers
FROM sizes LEFT JOIN groups USING (component) WHERE sizes.size >= 50"""
LARGEST_COMPONENT_MEMBERS_SQL = f"""{_CLOSED_CC}, {_SIZES},
top AS (SELECT component FROM sizes ORDER BY size DESC, component LIMIT 1)
SELECT cc.component, vt.id, vt.paper_id, vt.title, vt.year FROM cc JOIN top USING (component) JOIN vt ON vt.id = cc.id"""
DEGREE_THEN_COMPONENTS_SQL = f"""WITH RECURSIVE {_BASE},
v AS (SELECT id FROM deg WHERE degree >= 3 AND id IN (SELECT id FROM vt)),
e AS (SELECT src, dst FROM closed WHERE src IN (SELECT id FROM v) AND dst IN (SELECT id FROM v)),
{_CC}, {_SIZES}
SELECT cc.id, cc.component, sizes.size FROM cc JOIN sizes USING (component) WHERE sizes.size >= 5"""
_OPEN_CC = f"""WITH RECURSIVE {_BASE},
oe AS (SELECT src, {_hash('ref')} AS dst FROM refs),
v AS (SELECT src AS id FROM oe UNION SELECT dst FROM oe UNION SELECT id FROM vt),
e AS (SELECT src, dst FROM oe), {_CC}"""
OPEN_GRAPH_COMPONENTS_SQL = f"""{_OPEN_CC}
SELECT cc.id, cc.component, cc.id NOT IN (SELECT id FROM vt) AS placeholder FROM cc"""
PAPERS_WITH_COMPONENT_SQL = f"""{_OPEN_CC}
SELECT cc.component, p.id AS paper_id, p.title, p.year FROM p JOIN cc ON cc.id = {_hash('p.id')}"""
TITLED_COMPONENT_PREVIEW_SQL = f"""{_OPEN_CC}
SELECT cc.component, p.id AS paper_id, p.title, p.year FROM p JOIN cc ON cc.id = {_hash('p.id')}
ORDER BY cc.component, p.id, p.title NULLS LAST, p.year NULLS LAST LIMIT 10"""
PREVIEW_SQL = """SELECT id, title, year, "references" FROM papers
ORDER BY id NULLS LAST, title NULLS LAST, year NULLS LAST LIMIT 10"""
REPAIR_JSON_SQL = """WITH cut AS (
  SELECT frag_id,
    CASE WHEN strpos(text, '}') > 0 THEN regexp_extract(text, '^([\\s\\S]*\\})', 1)
         WHEN strpos(text, ']') > 0 THEN regexp_extract(text, '^([\\s\\S]*\\])', 1) END AS json
  FROM json_fragments)
SELECT frag_id, json,
  CASE WHEN json IS NULL THEN 'no_bracket'
       WHEN coalesce(try(json_valid(json)), false) THEN 'fixed' ELSE 'invalid' END AS status
FROM cut"""

COMPONENT_SUMMARY_SQL = f"""{_CLOSED_CC},
per_vertex AS (SELECT cc.component, count(*) AS size, min(vt.year) AS first_year, max(vt.year) AS last_year
               FROM cc JOIN vt ON vt.id = cc.id GROUP BY cc.component),
per_edge AS (SELECT cc.component, count(*) AS n_edges FROM closed JOIN cc ON cc.id = closed.src GROUP BY cc.component)
SELECT component, size, coalesce(n_edges, 0) AS n_edges, first_year, last_year
FROM per_vertex LEFT JOIN per_edge USING (component)"""
VENUE_CITATION_GRAPH_SQL = f"""WITH {_BASE},
vv AS (
  SELECT id, venue FROM (
    SELECT {_hash('id')} AS id, CASE WHEN venue.raw <> '' THEN venue.raw END AS venue,
           row_number() OVER (PARTITION BY {_hash('id')}
                              ORDER BY id, title IS NULL, title, year IS NULL, year, venue.raw NULLS FIRST) AS rn
    FROM p) WHERE rn = 1)
SELECT s.venue AS src_venue, d.venue AS dst_venue, count(*) AS n_citations
FROM closed JOIN vv s ON s.id = closed.src JOIN vv d ON d.id = closed.dst
WHERE s.venue IS NOT NULL AND d.venue IS NOT NULL AND s.venue <> d.venue
GROUP BY 1, 2"""

_RESTRICTED = f"""restricted AS (
  SELECT src, {_hash('ref')} AS dst FROM refs
  WHERE {_hash('ref')} IN (SELECT vertex_id FROM ids))"""
_LAYOUT = (
    "CAST('0x' || substr(md5('{seed}:{axis}:' || CAST(id AS VARCHAR)), 1, 8) AS BIGINT) / 4294967296 * {extent}"
)
NUMBER_EDGES_SQL = f"""WITH {_BASE}, {_RESTRICTED}
SELECT 'e' || CAST(row_number() OVER (ORDER BY src, dst) - 1 AS VARCHAR) AS edge_id, src AS source, dst AS target
FROM restricted"""
RANDOM_LAYOUT_SQL = f"""WITH {_BASE}
SELECT id, {_LAYOUT.format(seed=0, axis='x', extent=800)} AS x, {_LAYOUT.format(seed=0, axis='y', extent=600)} AS y,
       3::INTEGER AS size FROM vt"""
EXPORT_VERTICES_JSON_SQL = f"""WITH {_BASE} SELECT id, title AS label FROM vt
WHERE paper_id IS NOT NULL AND title IS NOT NULL"""
EXPORT_EDGES_JSON_SQL = f"WITH {_BASE} SELECT src AS source, dst AS target FROM closed"
EXPORT_EDGES_CSV_SQL = TITLED_EDGES_SQL
EXPORT_METADATA_CSV_SQL = f"""WITH {_BASE} SELECT {_CLEAN.format(t='title')} AS id, 'red' AS color, 10::INTEGER AS size
FROM vt WHERE paper_id IS NOT NULL AND title IS NOT NULL"""
EXPORT_COMPONENT_VERTICES_JSON_SQL = f"{_CLOSED_CC}, {_SIZES} SELECT component AS id FROM sizes WHERE size >= 50"
EXPORT_COMPONENT_METADATA_CSV_SQL = f"""{_CLOSED_CC}, {_SIZES}
SELECT component AS id, 'red' AS color, 10::INTEGER AS size FROM sizes WHERE size >= 50"""
EXPORT_COMPONENT_EDGES_CSV_SQL = f"""WITH {_BASE}, {_YEAR_EDGES}
SELECT src_group AS source, dst_group AS target FROM year_edges"""
EXPORT_COMPONENT_GROUPS_SQL = f"""{_CLOSED_CC}, {_SIZES}, {_MEMBERS.format(min_size=50)}
SELECT component AS componentId, list_sort(list(DISTINCT paper_id)) AS papers
FROM members JOIN ids ON ids.vertex_id = members.id GROUP BY component"""
EXPORT_NODE_LINK_SQL = f"WITH {_BASE} SELECT src AS source, dst AS target, 'cites' AS relationship FROM closed"
EXPORT_SIGMA_SQL = f"""WITH {_BASE}
SELECT id, title AS label, {_LAYOUT.format(seed=0, axis='x', extent=800)} AS x,
       {_LAYOUT.format(seed=0, axis='y', extent=600)} AS y, 3::INTEGER AS size FROM vt"""
EXPORT_GRAPH_SQL = f"""WITH {_BASE}
SELECT '_vertices.json' AS file_suffix, count(*) AS records FROM vt WHERE paper_id IS NOT NULL AND title IS NOT NULL
UNION ALL SELECT '_edges.json', count(*) FROM closed"""
WHOLE_GRAPH_EXPORT_JSON_SQL = f"""WITH {_BASE}
SELECT (SELECT count(*) FROM vt) AS vertices, (SELECT count(*) FROM closed) AS edges,
       (SELECT count(*) FROM vt WHERE paper_id IS NOT NULL AND title IS NOT NULL) AS vertex_records,
       (SELECT count(*) FROM closed) AS edge_records"""
DEGREE_FILTER_EXPORT_CSV_SQL = f"""WITH {_BASE},
kept AS (SELECT vt.* FROM vt JOIN deg ON deg.id = vt.id WHERE deg.degree >= 3),
kept_edges AS (SELECT * FROM closed WHERE src IN (SELECT id FROM kept) AND dst IN (SELECT id FROM kept))
SELECT (SELECT count(*) FROM kept) AS vertices, (SELECT count(*) FROM kept_edges) AS edges,
       (SELECT count(*) FROM kept_edges e JOIN kept s ON s.id = e.src JOIN kept d ON d.id = e.dst
        WHERE s.title IS NOT NULL AND d.title IS NOT NULL) AS edge_records,
       (SELECT count(*) FROM kept WHERE paper_id IS NOT NULL AND title IS NOT NULL) AS metadata_records"""
COMPONENTS_EXPORT_JSON_SQL = f"""{_CLOSED_CC}, {_SIZES},
top AS (SELECT size FROM sizes ORDER BY size DESC, component LIMIT 10)
SELECT (SELECT count(*) FROM papers) AS papers, (SELECT count(*) FROM vt) AS vertices,
       (SELECT count(*) FROM closed) AS edges, (SELECT count(*) FROM sizes) AS components,
       (SELECT coalesce(list(size ORDER BY size DESC), []::BIGINT[]) FROM top) AS top_sizes,
       (SELECT count(*) FROM sizes WHERE size >= 50) AS kept_components,
       (SELECT count(*) FROM sizes WHERE size >= 50) AS exported_vertices,
       0::BIGINT AS exported_edges"""
NOTEBOOK_SIGMA_EXPORT_SQL = f"""{_OPEN_CC}
SELECT (SELECT count(*) FROM papers) AS papers, (SELECT count(*) FROM v) AS open_vertices,
       (SELECT count(*) FROM oe) AS open_edges, (SELECT count(DISTINCT component) FROM cc) AS open_components,
       (SELECT count(*) FROM vt) AS nodes,
       (SELECT count(*) FROM oe WHERE src IN (SELECT id FROM vt) AND dst IN (SELECT id FROM vt)) AS doc_edges"""

COMPONENT_RANK_BY_CITATIONS_SQL = f"""{_CLOSED_CC},
cit AS (SELECT {_hash('id')} AS id, max(n_citation) AS citations FROM p GROUP BY 1),
per AS (SELECT cc.component, count(*) AS size, coalesce(sum(cit.citations), 0)::BIGINT AS total_citations,
               max(cit.citations) AS most_cited
        FROM cc LEFT JOIN cit ON cit.id = cc.id GROUP BY cc.component)
SELECT (row_number() OVER (ORDER BY total_citations DESC, size DESC, component))::INTEGER AS rank,
       component, size, total_citations, most_cited
FROM per ORDER BY total_citations DESC, size DESC, component LIMIT 10"""

ORACLE_SQL: dict[str, str] = {
    "component_rank_by_citations": COMPONENT_RANK_BY_CITATIONS_SQL,
    "number_edges": NUMBER_EDGES_SQL,
    "random_layout": RANDOM_LAYOUT_SQL,
    "export_vertices_json": EXPORT_VERTICES_JSON_SQL,
    "export_edges_json": EXPORT_EDGES_JSON_SQL,
    "export_edges_csv": EXPORT_EDGES_CSV_SQL,
    "export_metadata_csv": EXPORT_METADATA_CSV_SQL,
    "export_component_vertices_json": EXPORT_COMPONENT_VERTICES_JSON_SQL,
    "export_component_metadata_csv": EXPORT_COMPONENT_METADATA_CSV_SQL,
    "export_component_edges_csv": EXPORT_COMPONENT_EDGES_CSV_SQL,
    "export_component_groups": EXPORT_COMPONENT_GROUPS_SQL,
    "export_node_link": EXPORT_NODE_LINK_SQL,
    "export_sigma": EXPORT_SIGMA_SQL,
    "export_graph": EXPORT_GRAPH_SQL,
    "whole_graph_export_json": WHOLE_GRAPH_EXPORT_JSON_SQL,
    "degree_filter_export_csv": DEGREE_FILTER_EXPORT_CSV_SQL,
    "components_export_json": COMPONENTS_EXPORT_JSON_SQL,
    "notebook_sigma_export": NOTEBOOK_SIGMA_EXPORT_SQL,
    "component_summary": COMPONENT_SUMMARY_SQL,
    "venue_citation_graph": VENUE_CITATION_GRAPH_SQL,
    "vertex_ids": VERTEX_IDS_SQL,
    "paper_vertices": PAPER_VERTICES_SQL,
    "all_edges": ALL_EDGES_SQL,
    "citation_edges": CITATION_EDGES_SQL,
    "restrict_edges": RESTRICT_EDGES_SQL,
    "assemble_graph": ASSEMBLE_GRAPH_SQL,
    "valid_ids": VALID_IDS_SQL,
    "id_collisions": ID_COLLISIONS_SQL,
    "degrees": DEGREES_SQL,
    "dedup_edges": DEDUP_EDGES_SQL,
    "graph_summary": GRAPH_SUMMARY_SQL,
    "well_linked_papers": WELL_LINKED_PAPERS_SQL,
    "min_degree_subgraph": MIN_DEGREE_SUBGRAPH_SQL,
    "build_whole": BUILD_WHOLE_SQL,
    "self_citations": SELF_CITATIONS_SQL,
    "isolated_vertices": ISOLATED_VERTICES_SQL,
    "degree_histogram": DEGREE_HISTOGRAM_SQL,
    "graph_from_edges": GRAPH_FROM_EDGES_SQL,
    "contract_edges": CONTRACT_EDGES_SQL,
    "graph_from_year_contraction": GRAPH_FROM_YEAR_CONTRACTION_SQL,
    "labelled_vertices": LABELLED_VERTICES_SQL,
    "sanitized_titles": SANITIZED_TITLES_SQL,
    "styled_vertices": STYLED_VERTICES_SQL,
    "titled_edges": TITLED_EDGES_SQL,
    "paper_core": PAPER_CORE_SQL,
    "paper_metadata": PAPER_METADATA_SQL,
    "reference_resolution": REFERENCE_RESOLUTION_SQL,
    "duplicate_paper_records": DUPLICATE_PAPER_RECORDS_SQL,
    "connected_components": CONNECTED_COMPONENTS_SQL,
    "component_sizes": COMPONENT_SIZES_SQL,
    "stream_component_sizes": COMPONENT_SIZES_SQL,
    "stream_degrees": DEGREES_SQL,
    "component_size_histogram": COMPONENT_SIZE_HISTOGRAM_SQL,
    "top_components": TOP_COMPONENTS_SQL,
    "large_components": LARGE_COMPONENTS_SQL,
    "large_component_count": LARGE_COMPONENT_COUNT_SQL,
    "component_members": COMPONENT_MEMBERS_SQL,
    "component_papers": COMPONENT_PAPERS_SQL,
    "build_components": BUILD_COMPONENTS_SQL,
    "largest_component_members": LARGEST_COMPONENT_MEMBERS_SQL,
    "degree_then_components": DEGREE_THEN_COMPONENTS_SQL,
    "open_graph_components": OPEN_GRAPH_COMPONENTS_SQL,
    "papers_with_component": PAPERS_WITH_COMPONENT_SQL,
    "titled_component_preview": TITLED_COMPONENT_PREVIEW_SQL,
    "preview": PREVIEW_SQL,
    "repair_json": REPAIR_JSON_SQL,
}
