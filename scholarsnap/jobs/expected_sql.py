"""DuckDB SQL that states the expected result of jobs, straight from the
snapshot tables (registered as views named after them).

Each statement is a top-level constant named for what it computes. They
are written independently of the Spark code: SQL string functions and JSON
functions over the raw tables, with window functions where one row per ID
is kept. Shared pieces (the short-ID rule, parsing of raw lines, the loaded
works) are composed from the fragments below.
"""

from __future__ import annotations

CURRENT = "'2022_10_31'"


def short(x: str) -> str:
    """Text after the last '/'."""
    return f"regexp_extract({x}, '[^/]*$')"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def key(x: str) -> str:
    return short(strip(x))


def nz(x: str) -> str:
    return f"nullif({x}, '')"


ARCHIVE_RE = "'^(works|authors|institutions|venues|concepts)/[^/]+/[^/]+\\.gz$'"

DATA_ARCHIVES = f"""
SELECT regexp_extract(path, '^([^/]+)/([^/]+)/', 1) AS entity,
       regexp_extract(path, '^([^/]+)/([^/]+)/', 2) AS directory,
       path, size, modified
FROM snapshot_files
WHERE regexp_matches(path, {ARCHIVE_RE})
"""

PENDING_FILES = f"""
WITH a AS ({DATA_ARCHIVES}),
l AS (SELECT * FROM load_ledger WHERE version = {CURRENT})
SELECT a.entity, a.path, a.size, a.modified,
       CASE WHEN EXISTS (SELECT 1 FROM l WHERE l.path = a.path) THEN 'changed' ELSE 'new' END AS reason
FROM a
WHERE NOT EXISTS (SELECT 1 FROM l WHERE l.entity = a.entity AND l.path = a.path
                  AND l.size = a.size AND l.modified = a.modified)
"""

SCAN_MERGED_IDS = """
SELECT regexp_extract(source_file, '^merged_ids/([^/]+)/', 1) AS entity, id FROM merged_ids
"""

MERGED_ID_SETS = f"""
SELECT regexp_extract(source_file, '^merged_ids/([^/]+)/', 1) AS entity, {key('id')} AS id,
       count(DISTINCT source_file) AS n_files
FROM merged_ids
WHERE regexp_extract(source_file, '^merged_ids/([^/]+)/', 1) IN ('works', 'authors', 'institutions', 'venues')
GROUP BY ALL
"""

DIFF_FILE_LISTINGS = f"""
WITH o AS (SELECT DISTINCT path, size, modified FROM load_ledger WHERE version = {CURRENT}),
n AS (SELECT path, size, modified FROM ({DATA_ARCHIVES})),
p AS (SELECT path FROM o UNION SELECT path FROM n)
SELECT p.path,
  CASE WHEN NOT EXISTS (SELECT 1 FROM o WHERE o.path = p.path) THEN 'added'
       WHEN NOT EXISTS (SELECT 1 FROM n WHERE n.path = p.path) THEN 'removed'
       WHEN EXISTS (SELECT 1 FROM o JOIN n ON o.path = n.path
                    WHERE o.path = p.path AND o.size = n.size AND o.modified = n.modified) THEN 'unchanged'
       ELSE 'changed' END AS status,
  (SELECT max(size) FROM o WHERE o.path = p.path) AS old_size,
  (SELECT max(size) FROM n WHERE n.path = p.path) AS new_size
FROM p
"""

RECORD_LOADED_FILES = f"""
WITH pend AS ({PENDING_FILES})
SELECT DISTINCT entity, version, path, size, modified FROM load_ledger
UNION
SELECT entity, {CURRENT} AS version, path, size, modified FROM pend WHERE entity = 'works'
"""

SHORT_ID = f"""
SELECT id AS value, {short('id')} AS short, {short('host_venue.id')} AS host_short FROM works
"""

SHORT_DOI = """
SELECT doi, replace(doi, 'https://doi.org/', '') AS bare, replace(ids.doi, 'https://doi.org/', '') AS ids_bare
FROM works
"""

SHORT_ID_LIST = f"""
SELECT id, list_transform(referenced_works, lambda x: {short('x')}) AS refs,
       CAST(len(referenced_works) AS INTEGER) AS n
FROM works
"""

DROP_MERGED = f"""
SELECT w.id, w.source_file, w.referenced_works FROM works w
WHERE NOT EXISTS (SELECT 1 FROM merged_ids m WHERE m.entity = 'works' AND {key('m.id')} = {key('w.id')})
"""

DROP_MERGED_RAW_MATCH = """
SELECT w.id, w.source_file FROM works w
WHERE NOT EXISTS (SELECT 1 FROM merged_ids m WHERE m.entity = 'works' AND m.id = w.id)
"""

# Lower case, the letters that do not decompose, then accents stripped.
FOLD = (
    "strip_accents(replace(replace(replace(replace(replace(replace(replace(replace(lower({x}), "
    "'ß', 'ss'), 'æ', 'ae'), 'œ', 'oe'), 'ø', 'o'), 'ł', 'l'), 'đ', 'd'), 'ð', 'd'), 'þ', 'th'))"
)


def fold(x: str) -> str:
    return FOLD.format(x=x)


NAMES = """
SELECT 'authors.display_name' AS source, display_name AS value FROM authors
UNION ALL SELECT 'venues.display_name', display_name FROM venues
"""

FOLD_KEYWORD = f"""
SELECT source, value, {fold('value')} AS folded FROM ({NAMES}
UNION ALL SELECT 'venues.publisher', publisher FROM venues)
"""

CAP_KEYWORD = f"""
SELECT source, value, CAST(length(value) AS INTEGER) AS length,
       CASE WHEN length(value) <= 128 THEN value END AS searchable
FROM ({NAMES})
"""

DROP_FIELDS = """
SELECT id,
  CASE WHEN ids IS NULL THEN NULL ELSE {'pmid': ids.pmid, 'mag': ids.mag} END AS ids,
  CASE WHEN host_venue IS NULL THEN NULL ELSE {'id': host_venue.id, 'pmid': host_venue.pmid} END AS host_venue,
  19 AS n_columns
FROM works
"""

PRUNE_EMPTY = """
SELECT nullif(id, '') AS id, nullif(country_code, '') AS country_code, works_count,
  CASE WHEN len(associated_institutions) > 0 THEN CAST(len(associated_institutions) AS INTEGER) END AS n_associated,
  geo.region AS geo_region
FROM institutions
"""

CLEAN_NESTED_ARRAYS = f"""
SELECT id,
  list_transform(concepts, lambda c: CASE WHEN c IS NULL THEN NULL
      ELSE {{'id': {nz(short('c.id'))}, 'score': c.score}} END) AS concepts,
  list_transform(alternate_host_venues, lambda v: CASE WHEN v IS NULL THEN NULL
      ELSE {{'id': {nz(short('v.id'))}, 'url': {nz('v.url')}}} END) AS alternate_host_venues
FROM works
"""


def clean_authorships_expr(col: str) -> str:
    return CLEAN_AUTHORSHIPS_EXPR.replace("list_transform(authorships,", f"list_transform({col},", 1)


CLEAN_AUTHORSHIPS_EXPR = f"""
list_transform(authorships, lambda a: CASE WHEN a IS NULL THEN NULL ELSE {{
  'author': CASE WHEN {nz(short('a.author.id'))} IS NULL AND {nz(short('a.author.orcid'))} IS NULL THEN NULL
            ELSE {{'id': {nz(short('a.author.id'))}, 'orcid': {nz(short('a.author.orcid'))}}} END,
  'institutions': CASE WHEN len(a.institutions) > 0 THEN list_transform(a.institutions, lambda i:
            CASE WHEN i IS NULL THEN NULL ELSE {{'id': {nz(short('i.id'))}, 'ror': {nz(short('i.ror'))}}} END) END
}} END)
"""

CLEAN_AUTHORSHIPS = f"SELECT id, {CLEAN_AUTHORSHIPS_EXPR} AS authorships FROM works"


def abstract_from(keys: str, vals: str) -> str:
    """Abstract text from parallel lists of index keys and JSON position
    lists: a repeated key keeps its first place and its last list. NULL
    when no position is left (the caller turns that into '')."""
    return f"""(
  SELECT string_agg(w, ' ' ORDER BY pos, ord)
  FROM (
    SELECT e.k AS w, e.ord AS ord, unnest(from_json(e.v, '["INTEGER"]')) AS pos
    FROM (SELECT k, min(i) AS ord, arg_max(v, i) AS v
          FROM (SELECT unnest({keys}) AS k, unnest({vals}) AS v, generate_subscripts({keys}, 1) AS i)
          GROUP BY k) e
  ) x
  WHERE x.pos IS NOT NULL
)"""


def typed_abstract(m: str) -> str:
    keys = f"map_keys({m})"
    vals = f"list_transform(map_values({m}), lambda v: CAST(to_json(v) AS VARCHAR))"
    body = abstract_from(keys, vals)
    return f"CASE WHEN {m} IS NULL OR cardinality({m}) = 0 THEN NULL ELSE coalesce({body}, '') END"


def json_abstract(j: str) -> str:
    keys = f"json_keys({j})"
    vals = f"list_transform(json_extract({j}, '$.*'), lambda v: CAST(v AS VARCHAR))"
    body = abstract_from(keys, vals)
    return (
        f"CASE WHEN {j} IS NULL OR json_type({j}) <> 'OBJECT' OR len(json_keys({j})) = 0 THEN NULL "
        f"ELSE coalesce({body}, '') END"
    )


CLEAN_WORKS = f"""
SELECT {nz(short('id'))} AS id,
  {nz("replace(doi, 'https://doi.org/', '')")} AS doi,
  {nz('display_name')} AS display_name, {nz('type')} AS type, publication_year, is_retracted,
  CASE WHEN ids IS NULL OR ({short('ids.pmid')} IS NULL AND ids.mag IS NULL) THEN NULL
       ELSE {{'pmid': {short('ids.pmid')}, 'mag': ids.mag}} END AS ids,
  CASE WHEN {nz(short('host_venue.id'))} IS NULL AND {nz(short('host_venue.pmid'))} IS NULL THEN NULL
       ELSE {{'id': {nz(short('host_venue.id'))}, 'pmid': {nz(short('host_venue.pmid'))}}} END AS host_venue,
  CASE WHEN {nz('biblio.volume')} IS NULL AND {nz('biblio.issue')} IS NULL THEN NULL
       ELSE {{'volume': {nz('biblio.volume')}, 'issue': {nz('biblio.issue')}}} END AS biblio,
  CASE WHEN len(referenced_works) > 0 THEN list_transform(referenced_works, lambda x: {short('x')}) END
      AS referenced_works,
  {typed_abstract('abstract_inverted_index')} AS abstract
FROM works
"""

CLEAN_VENUES = f"""
SELECT {nz(short('id'))} AS id, {nz('display_name')} AS display_name, {nz('publisher')} AS publisher,
  {nz('country_code')} AS country_code, {nz('type')} AS type, {nz('created_date')} AS created_date,
  CASE WHEN ids IS NULL OR (ids.catalog IS NULL AND ids.wikidata IS NULL AND ids.wikipedia IS NULL
                            AND ids.mag IS NULL) THEN NULL
       ELSE {{'catalog': {short('ids.catalog')}, 'wikidata': ids.wikidata, 'wikipedia': ids.wikipedia,
              'mag': ids.mag}} END AS ids
FROM venues
"""

CLEAN_AUTHORS = f"""
SELECT {nz(short('id'))} AS id, {nz(short('orcid'))} AS orcid, {nz('display_name')} AS display_name,
  CASE WHEN ids IS NULL OR (ids.catalog IS NULL AND ids.orcid IS NULL AND ids.mag IS NULL) THEN NULL
       ELSE {{'catalog': {short('ids.catalog')}, 'orcid': {short('ids.orcid')}, 'mag': ids.mag}} END AS ids,
  CASE WHEN last_known_institution IS NULL OR (last_known_institution.id IS NULL
         AND last_known_institution.ror IS NULL AND last_known_institution.display_name IS NULL
         AND last_known_institution.country_code IS NULL AND last_known_institution.type IS NULL) THEN NULL
       ELSE {{'id': {short('last_known_institution.id')}, 'ror': {short('last_known_institution.ror')},
              'display_name': last_known_institution.display_name,
              'country_code': last_known_institution.country_code,
              'type': last_known_institution.type}} END AS last_known_institution
FROM authors
"""

CLEAN_INSTITUTIONS = f"""
SELECT {nz(short('id'))} AS id, {nz(short('ror'))} AS ror, {nz(short('wikidata'))} AS wikidata,
  {nz('display_name')} AS display_name, {nz('country_code')} AS country_code,
  CASE WHEN ids IS NULL OR (ids.catalog IS NULL AND ids.ror IS NULL AND ids.wikidata IS NULL
                            AND ids.wikipedia IS NULL AND ids.mag IS NULL) THEN NULL
       ELSE {{'catalog': {short('ids.catalog')}, 'ror': {short('ids.ror')}, 'wikidata': {short('ids.wikidata')},
              'wikipedia': {short('ids.wikipedia')}, 'mag': ids.mag}} END AS ids,
  CASE WHEN {nz('geo.city')} IS NULL AND {nz('geo.region')} IS NULL AND geo.latitude IS NULL
            AND geo.longitude IS NULL THEN NULL
       ELSE {{'city': {nz('geo.city')}, 'region': {nz('geo.region')}, 'latitude': geo.latitude,
              'longitude': geo.longitude}} END AS geo
FROM institutions
"""

CLEAN_CONCEPTS = f"""
SELECT {nz(short('id'))} AS id, {nz(short('wikidata'))} AS wikidata, {nz('display_name')} AS display_name,
  {nz('description')} AS description, level,
  CASE WHEN ids IS NULL OR (ids.catalog IS NULL AND ids.wikidata IS NULL AND ids.wikipedia IS NULL
                            AND ids.mag IS NULL) THEN NULL
       ELSE {{'catalog': {short('ids.catalog')}, 'wikidata': {short('ids.wikidata')},
              'wikipedia': {short('ids.wikipedia')}, 'mag': ids.mag}} END AS ids,
  CASE WHEN len(ancestors) > 0 THEN list_transform(ancestors, lambda a: CASE WHEN a IS NULL THEN NULL
       ELSE {{'id': {short('a.id')}, 'wikidata': {short('a.wikidata')}, 'level': a.level}} END) END AS ancestors
FROM concepts
"""

# --- raw lines -----------------------------------------------------------------


def _json_int_ok(field: str, target: str) -> str:
    """True when the raw JSON value of ``field`` is absent, null, or an
    integer (number or text of sign and digits) that fits ``target``."""
    t = f"json_type(json_extract(line, '$.{field}'))"
    s = f"json_extract_string(line, '$.{field}')"
    return (
        f"({t} IS NULL OR {t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT') AND TRY_CAST({s} AS {target}) IS NOT NULL) "
        f"OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+') AND TRY_CAST({s} AS {target}) IS NOT NULL))"
    )


def _json_int(field: str, target: str) -> str:
    s = f"json_extract_string(line, '$.{field}')"
    t = f"json_type(json_extract(line, '$.{field}'))"
    return (
        f"CASE WHEN {t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'VARCHAR' AND regexp_full_match({s}, '[+-]?[0-9]+')) "
        f"THEN TRY_CAST({s} AS {target}) END"
    )


RAW_ID_TEXT = (
    "CASE WHEN json_type(json_extract(line, '$.id')) = 'DOUBLE' "
    "THEN CAST(CAST(json_extract_string(line, '$.id') AS DOUBLE) AS HUGEINT)::VARCHAR "
    "ELSE json_extract_string(line, '$.id') END"
)

PARSED_LINES = f"""
SELECT entity, source_file, line_no, line, is_empty, is_obj,
  CASE WHEN is_obj THEN {RAW_ID_TEXT} END AS raw_id,
  CASE WHEN is_obj THEN json_type(json_extract(line, '$.id')) END AS id_type,
  CASE WHEN is_obj AND entity = 'works' THEN NOT {_json_int_ok('publication_year', 'SMALLINT')}
       WHEN is_obj AND entity = 'concepts' THEN NOT {_json_int_ok('level', 'SMALLINT')}
       ELSE false END AS bad_type
FROM (
  SELECT *, regexp_full_match(coalesce(line, ''), '\\s*') AS is_empty,
         (NOT regexp_full_match(coalesce(line, ''), '\\s*'))
           AND CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
  FROM raw_lines
)
"""

RAW_STATUS = f"""
SELECT entity, source_file, line_no, line, is_obj, raw_id, id_type,
  CASE WHEN is_empty THEN 'empty'
       WHEN NOT is_obj THEN 'malformed'
       WHEN raw_id IS NULL OR {key('raw_id')} = '' THEN 'missing_id'
       WHEN bad_type THEN 'bad_type' END AS reason,
  CASE WHEN is_obj THEN {key('raw_id')} END AS id
FROM ({PARSED_LINES})
"""

LOAD_RAW_DROP = f"""
SELECT entity, source_file, line_no, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status,
       reason, id
FROM ({RAW_STATUS})
"""

QUARANTINE_REJECTS = f"""
SELECT entity, source_file, line_no, line, reason FROM ({RAW_STATUS}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'works', source_file, NULL, NULL, 'missing_id' FROM works WHERE id IS NULL OR {key('id')} = ''
UNION ALL
SELECT 'authors', source_file, NULL, NULL, 'missing_id' FROM authors WHERE id IS NULL OR {key('id')} = ''
"""

NUMERIC_ID_TO_STRING = f"""
SELECT source_file, line_no, entity, raw_id AS id_text FROM ({PARSED_LINES})
WHERE is_obj AND id_type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
"""

CONFORM_TYPES = f"""
SELECT source_file, line_no, {_json_int('level', 'SMALLINT')} AS level,
  TRY_CAST(json_extract_string(line, '$.updated_date') AS TIMESTAMP) AS updated_date,
  {_json_int_ok('level', 'SMALLINT')} AND {_json_int_ok('works_count', 'INTEGER')}
    AND {_json_int_ok('cited_by_count', 'INTEGER')}
    AND (json_extract_string(line, '$.updated_date') IS NULL
         OR TRY_CAST(json_extract_string(line, '$.updated_date') AS TIMESTAMP) IS NOT NULL) AS ok
FROM ({PARSED_LINES}) WHERE entity = 'concepts' AND is_obj
"""

SCAN_JSONL_LINES = f"""
SELECT source_file, line_no, is_obj AS parsed, raw_id AS id,
  CASE WHEN is_obj THEN {_json_int('publication_year', 'SMALLINT')} END AS publication_year,
  CASE WHEN is_obj AND json_type(json_extract(line, '$.referenced_works')) = 'ARRAY'
       THEN CAST(json_array_length(json_extract(line, '$.referenced_works')) AS INTEGER) END AS n_referenced,
  CASE WHEN NOT is_obj THEN line END AS corrupt
FROM ({PARSED_LINES}) WHERE entity = 'works'
"""

REBUILD_ABSTRACT = f"""
SELECT source_file, id, {typed_abstract('abstract_inverted_index')} AS abstract FROM works
UNION ALL
SELECT source_file, raw_id AS id, {json_abstract("json_extract(line, '$.abstract_inverted_index')")} AS abstract
FROM ({PARSED_LINES}) WHERE entity = 'works' AND is_obj
"""

# --- loaded works ----------------------------------------------------------------

RAW_AUTHORSHIPS = (
    "from_json(json_extract(line, '$.authorships'), "
    "'[{\"author\": {\"id\": \"VARCHAR\", \"orcid\": \"VARCHAR\"}, "
    "\"institutions\": [{\"id\": \"VARCHAR\", \"ror\": \"VARCHAR\"}]}]')"
)
RAW_CONCEPTS = (
    "from_json(json_extract(line, '$.concepts'), '[{\"id\": \"VARCHAR\", \"score\": \"DOUBLE\"}]')"
)

WORKS_RECORDS = f"""
SELECT source_file, id AS raw_id, {key('id')} AS k, NULL AS reason, doi, display_name, type, publication_year,
  cited_by_count, is_retracted, updated_date, ids.mag AS mag, host_venue.id AS hv_id,
  {CLEAN_AUTHORSHIPS_EXPR} AS authorships,
  list_transform(concepts, lambda c: CASE WHEN c IS NULL THEN NULL
      ELSE {{'id': {nz(short('c.id'))}, 'score': c.score}} END) AS concepts,
  referenced_works, {typed_abstract('abstract_inverted_index')} AS abstract
FROM works
UNION ALL
SELECT source_file, raw_id, id AS k, reason,
  json_extract_string(line, '$.doi'), json_extract_string(line, '$.display_name'),
  json_extract_string(line, '$.type'), {_json_int('publication_year', 'SMALLINT')},
  {_json_int('cited_by_count', 'INTEGER')},
  TRY_CAST(json_extract_string(line, '$.is_retracted') AS BOOLEAN),
  TRY_CAST(json_extract_string(line, '$.updated_date') AS TIMESTAMP),
  TRY_CAST(json_extract_string(line, '$.ids.mag') AS BIGINT),
  json_extract_string(line, '$.host_venue.id'),
  {clean_authorships_expr(RAW_AUTHORSHIPS)},
  list_transform({RAW_CONCEPTS}, lambda c: CASE WHEN c IS NULL THEN NULL
      ELSE {{'id': {nz(short('c.id'))}, 'score': c.score}} END),
  CASE WHEN json_type(json_extract(line, '$.referenced_works')) = 'ARRAY'
       THEN from_json(json_extract(line, '$.referenced_works'), '["VARCHAR"]') END,
  {json_abstract("json_extract(line, '$.abstract_inverted_index')")}
FROM ({RAW_STATUS}) WHERE entity = 'works' AND is_obj
"""

LOADED_WORKS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT k AS id, {nz("replace(doi, 'https://doi.org/', '')")} AS doi, {nz('display_name')} AS display_name,
    {nz('type')} AS type, publication_year, cited_by_count, is_retracted, updated_date, mag,
    {nz(short('hv_id'))} AS host_venue_id, authorships, concepts,
    CASE WHEN len(referenced_works) > 0 THEN list_transform(referenced_works, lambda x: {short('x')}) END
      AS referenced_works,
    abstract, source_file,
    row_number() OVER (PARTITION BY k ORDER BY updated_date DESC NULLS LAST, source_file DESC) AS rn
  FROM ({WORKS_RECORDS}) r
  WHERE reason IS NULL AND k IS NOT NULL AND k <> ''
    AND NOT EXISTS (SELECT 1 FROM merged_ids m WHERE m.entity = 'works' AND {key('m.id')} = r.k)
) WHERE rn = 1
"""

PENDING_WORKS = f"SELECT path FROM ({PENDING_FILES}) WHERE entity = 'works'"

LOAD_WORKS = (
    LOADED_WORKS.replace(
        "WHERE reason IS NULL AND k IS NOT NULL",
        f"WHERE source_file IN ({PENDING_WORKS}) AND reason IS NULL AND k IS NOT NULL",
    )
    .replace("SELECT * EXCLUDE (rn) FROM (", "SELECT id, doi, display_name, publication_year, cited_by_count, "
             "host_venue_id, referenced_works, abstract, source_file FROM (", 1)
)

LISTED_WORKS = f"SELECT path FROM ({DATA_ARCHIVES}) WHERE entity = 'works'"

REFRESH_VERSION = LOADED_WORKS.replace(
    "WHERE reason IS NULL AND k IS NOT NULL",
    f"WHERE source_file IN ({LISTED_WORKS}) AND reason IS NULL AND k IS NOT NULL",
).replace("SELECT * EXCLUDE (rn) FROM (", "SELECT id, doi, updated_date, source_file FROM (", 1)

SEARCHABLE_WORKS = f"""
SELECT id, doi, display_name, publication_year, type, cited_by_count, is_retracted, mag, host_venue_id,
  coalesce(list_filter(list_transform(authorships, lambda a: a.author.id), lambda x: x IS NOT NULL),
           []::VARCHAR[]) AS author_ids,
  coalesce(list_filter(flatten(list_transform(authorships, lambda a:
           coalesce(list_transform(a.institutions, lambda i: i.id), []::VARCHAR[]))), lambda x: x IS NOT NULL),
           []::VARCHAR[]) AS institution_ids,
  coalesce(list_filter(list_transform(concepts, lambda c: c.id), lambda x: x IS NOT NULL), []::VARCHAR[])
    AS concept_ids,
  coalesce(referenced_works, []::VARCHAR[]) AS referenced_works
FROM ({LOADED_WORKS})
"""

CITATION_COUNTS = f"""
WITH w AS ({LOADED_WORKS}),
c AS (SELECT ref AS id, count(*) AS citing FROM (SELECT DISTINCT id AS src, unnest(referenced_works) AS ref FROM w)
      GROUP BY ref)
SELECT w.id, coalesce(c.citing, 0) AS citing, w.cited_by_count AS stated FROM w LEFT JOIN c ON w.id = c.id
"""

DANGLING_REFERENCES = f"""
WITH w AS ({LOADED_WORKS}),
r AS (SELECT id, ref, CAST(count(*) AS INTEGER) AS n FROM (SELECT id, unnest(referenced_works) AS ref FROM w)
      WHERE ref IS NOT NULL GROUP BY ALL)
SELECT r.id, r.ref,
  CASE WHEN EXISTS (SELECT 1 FROM merged_ids m WHERE m.entity = 'works' AND {key('m.id')} = r.ref)
       THEN 'merged' ELSE 'missing' END AS reason, r.n
FROM r WHERE r.ref NOT IN (SELECT id FROM w)
"""

WORKS_CITING = f"""
SELECT id, CAST(len(list_filter(referenced_works, lambda r: r = 'W3999000003')) AS INTEGER) AS n_times
FROM ({LOADED_WORKS}) WHERE list_contains(referenced_works, 'W3999000003')
"""

RETRACTED_WORKS = f"SELECT id, doi, publication_year FROM ({LOADED_WORKS}) WHERE is_retracted"

LOOKUP_WORK_BY_DOI = f"""
SELECT id, doi, display_name FROM ({LOADED_WORKS})
WHERE doi IN ('10.5555/jx.2018.9000003', '10.5555/jx.2021.9000010')
"""

WORKS_BY_AUTHOR = f"""
SELECT id, CAST(list_position(list_transform(authorships, lambda a: a.author.id), 'A5000000055') AS INTEGER)
       AS position, publication_year
FROM ({LOADED_WORKS})
WHERE list_contains(list_transform(authorships, lambda a: a.author.id), 'A5000000055')
"""

WORKS_BY_INSTITUTION = f"""
SELECT id, publication_year FROM ({SEARCHABLE_WORKS}) WHERE list_contains(institution_ids, 'I100000199')
"""

WORKS_BY_CONCEPT = f"""
SELECT id, list_max(list_transform(list_filter(concepts, lambda c: c.id = 'C43089'), lambda c: c.score)) AS score
FROM ({LOADED_WORKS}) WHERE len(list_filter(concepts, lambda c: c.id = 'C43089')) > 0
"""

FILTER_RANGE = f"""
SELECT id, publication_year, cited_by_count, mag FROM ({LOADED_WORKS})
WHERE publication_year BETWEEN 2000 AND 2015 AND cited_by_count >= 10
"""

VENUE_WORK_COUNTS = f"""
WITH w AS ({LOADED_WORKS}),
v AS (SELECT {nz(short('id'))} AS venue_id, {nz('display_name')} AS display_name, works_count AS declared
      FROM venues),
g AS (SELECT host_venue_id AS venue_id, count(*) AS n_works FROM w GROUP BY 1)
SELECT g.venue_id, v.display_name, g.n_works, v.declared, g.n_works / (SELECT count(*) FROM w) AS share
FROM g LEFT JOIN v ON g.venue_id = v.venue_id
"""

PAGE_RESULTS = f"""
SELECT rank, id, cited_by_count FROM (
  SELECT row_number() OVER (ORDER BY cited_by_count DESC NULLS LAST, id COLLATE "C" ASC) AS rank, id, cited_by_count
  FROM ({LOADED_WORKS})
) WHERE rank BETWEEN 51 AND 75
"""

TOKENS = "list_distinct(regexp_extract_all(lower(coalesce({x}, '')), '[\\p{{L}}\\p{{N}}]+'))"

MATCH_TEXT = f"""
SELECT id, CAST(len(list_intersect(list_distinct(list_concat({TOKENS.format(x='display_name')},
                                                             {TOKENS.format(x='abstract')})),
                                    ['munren', 'kalohuta'])) AS INTEGER) AS n_matched
FROM ({LOADED_WORKS})
WHERE len(list_intersect(list_distinct(list_concat({TOKENS.format(x='display_name')},
                                                   {TOKENS.format(x='abstract')})), ['munren', 'kalohuta'])) = 2
"""

STATEMENTS = {
    "list_snapshot_files": DATA_ARCHIVES,
    "pending_files": PENDING_FILES,
    "scan_merged_ids": SCAN_MERGED_IDS,
    "merged_id_sets": MERGED_ID_SETS,
    "diff_file_listings": DIFF_FILE_LISTINGS,
    "record_loaded_files": RECORD_LOADED_FILES,
    "short_id": SHORT_ID,
    "short_doi": SHORT_DOI,
    "short_id_list": SHORT_ID_LIST,
    "drop_merged": DROP_MERGED,
    "drop_merged_raw_match": DROP_MERGED_RAW_MATCH,
    "fold_keyword": FOLD_KEYWORD,
    "cap_keyword": CAP_KEYWORD,
    "drop_fields": DROP_FIELDS,
    "prune_empty": PRUNE_EMPTY,
    "clean_nested_arrays": CLEAN_NESTED_ARRAYS,
    "clean_authorships": CLEAN_AUTHORSHIPS,
    "clean_works": CLEAN_WORKS,
    "clean_venues": CLEAN_VENUES,
    "clean_authors": CLEAN_AUTHORS,
    "clean_institutions": CLEAN_INSTITUTIONS,
    "clean_concepts": CLEAN_CONCEPTS,
    "load_raw_drop": LOAD_RAW_DROP,
    "quarantine_rejects": QUARANTINE_REJECTS,
    "numeric_id_to_string": NUMERIC_ID_TO_STRING,
    "conform_types": CONFORM_TYPES,
    "scan_jsonl_lines": SCAN_JSONL_LINES,
    "rebuild_abstract": REBUILD_ABSTRACT,
    "load_works": LOAD_WORKS,
    "refresh_version": REFRESH_VERSION,
    "searchable_works": SEARCHABLE_WORKS,
    "citation_counts": CITATION_COUNTS,
    "dangling_references": DANGLING_REFERENCES,
    "works_citing": WORKS_CITING,
    "retracted_works": RETRACTED_WORKS,
    "lookup_work_by_doi": LOOKUP_WORK_BY_DOI,
    "works_by_author": WORKS_BY_AUTHOR,
    "works_by_institution": WORKS_BY_INSTITUTION,
    "works_by_concept": WORKS_BY_CONCEPT,
    "filter_range": FILTER_RANGE,
    "venue_work_counts": VENUE_WORK_COUNTS,
    "page_results": PAGE_RESULTS,
    "match_text": MATCH_TEXT,
}


# --- other entities ---------------------------------------------------------------


def not_merged(entity: str, k: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM merged_ids m WHERE m.entity = '{entity}' AND {key('m.id')} = {k})"


def js(path: str) -> str:
    return f"json_extract_string(line, '$.{path}')"


def all_null(col: str, fields: list[str]) -> str:
    return f"({col} IS NULL OR (" + " AND ".join(f"{col}.{f} IS NULL" for f in fields) + "))"


LKI_FIELDS = ["id", "ror", "display_name", "country_code", "type"]

AUTHORS_RECORDS = f"""
SELECT source_file, {key('id')} AS k, NULL AS reason, orcid, display_name, works_count, cited_by_count,
  updated_date, ids.catalog AS catalog, ids.mag AS mag, last_known_institution AS lki
FROM authors
UNION ALL
SELECT source_file, id, reason, {js('orcid')}, {js('display_name')}, {_json_int('works_count', 'INTEGER')},
  {_json_int('cited_by_count', 'INTEGER')}, TRY_CAST({js('updated_date')} AS TIMESTAMP), {js('ids.catalog')},
  TRY_CAST({js('ids.mag')} AS BIGINT),
  CASE WHEN json_type(json_extract(line, '$.last_known_institution')) = 'OBJECT' THEN
    {{'id': {js('last_known_institution.id')}, 'ror': {js('last_known_institution.ror')},
      'display_name': {js('last_known_institution.display_name')},
      'country_code': {js('last_known_institution.country_code')}, 'type': {js('last_known_institution.type')}}}
  END
FROM ({RAW_STATUS}) WHERE entity = 'authors' AND is_obj
"""

LOADED_AUTHORS = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT k AS id, {nz(short('orcid'))} AS orcid, {nz('display_name')} AS display_name, works_count,
    cited_by_count, updated_date, {short('catalog')} AS catalog, mag,
    CASE WHEN {all_null('lki', LKI_FIELDS)} THEN NULL ELSE {short('lki.id')} END AS lki_id,
    CASE WHEN {all_null('lki', LKI_FIELDS)} THEN NULL ELSE lki.country_code END AS lki_country_code,
    source_file,
    row_number() OVER (PARTITION BY k ORDER BY updated_date DESC NULLS LAST, source_file DESC) AS rn
  FROM ({AUTHORS_RECORDS}) r
  WHERE reason IS NULL AND k IS NOT NULL AND k <> '' AND {not_merged('authors', 'r.k')}
) WHERE rn = 1
"""


def search_key_sql(x: str) -> str:
    return f"CASE WHEN length({x}) <= 128 THEN {fold(x)} END"


SEARCHABLE_AUTHORS = f"""
SELECT id, {search_key_sql('display_name')} AS name_key, works_count, cited_by_count, lki_id, lki_country_code,
  mag, catalog
FROM ({LOADED_AUTHORS})
"""


def pending_of(entity: str) -> str:
    return f"SELECT path FROM ({PENDING_FILES}) WHERE entity = '{entity}'"


LOAD_AUTHORS = f"""
SELECT id, orcid, display_name, works_count, cited_by_count, lki_id, lki_country_code, source_file
FROM ({LOADED_AUTHORS.replace("WHERE reason IS NULL", f"WHERE source_file IN ({pending_of('authors')}) AND reason IS NULL")})
"""

AUTHORS_BY_INSTITUTION = f"""
SELECT id, lki_id, lki_country_code, works_count FROM ({LOADED_AUTHORS})
WHERE lki_id IN ('I100000199', 'I100003965') AND lki_country_code = 'US'
"""

FILTER_COUNTS_RANGE = f"""
SELECT 'authors' AS entity, id, works_count, cited_by_count FROM ({LOADED_AUTHORS})
WHERE works_count BETWEEN 10 AND 40 AND cited_by_count <= 800
"""

ORPHAN_AUTHORSHIPS = f"""
WITH w AS ({LOADED_WORKS}), a AS ({LOADED_AUTHORS}),
p AS (SELECT DISTINCT id AS work_id, unnest(list_transform(authorships, lambda x: x.author.id)) AS author_id FROM w)
SELECT work_id, author_id,
  CASE WHEN {not_merged('authors', 'p.author_id')} THEN 'missing' ELSE 'merged' END AS reason
FROM p WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM a)
"""

SEARCHABLE_VENUES = f"""
SELECT {nz(short('id'))} AS id, {search_key_sql(nz('display_name'))} AS name_key,
  {search_key_sql(nz('publisher'))} AS publisher_key, {nz('country_code')} AS country_code, {nz('type')} AS type,
  works_count, cited_by_count, ids.mag AS mag, ids.wikidata AS wikidata,
  {nz('display_name')} AS display_name, {nz('publisher')} AS publisher
FROM venues v WHERE {not_merged('venues', key('v.id'))}
"""

LOOKUP_NAME = f"""
SELECT id, display_name, publisher,
  CASE WHEN name_key = 'om verlag' AND publisher_key = 'om verlag' THEN 'both'
       WHEN name_key = 'om verlag' THEN 'display_name' ELSE 'publisher' END AS matched
FROM ({SEARCHABLE_VENUES}) WHERE name_key = 'om verlag' OR publisher_key = 'om verlag'
"""

SEARCHABLE_INSTITUTIONS = f"""
SELECT {nz(short('id'))} AS id, {search_key_sql(nz('display_name'))} AS name_key,
  {nz('country_code')} AS country_code, {nz('type')} AS type, works_count, cited_by_count, ids.mag AS mag,
  {short('ids.wikidata')} AS wikidata, {nz('geo.city')} AS city, {nz('display_name')} AS display_name
FROM institutions i WHERE {not_merged('institutions', key('i.id'))}
"""

LOOKUP_INSTITUTIONS_EXACT = f"""
SELECT id, display_name, country_code, type FROM ({SEARCHABLE_INSTITUTIONS})
WHERE country_code = 'US' AND type IN ('education', 'healthcare')
"""

SEARCHABLE_CONCEPTS = f"""
SELECT {nz(short('id'))} AS id, {search_key_sql(nz('display_name'))} AS name_key, {nz('description')} AS description,
  level, {nz(short('wikidata'))} AS wikidata, works_count, cited_by_count, ids.mag AS mag,
  {short('ids.wikipedia')} AS wikipedia,
  CASE WHEN len(ancestors) > 0 THEN list_transform(ancestors, lambda a: {short('a.id')}) ELSE []::VARCHAR[] END
    AS ancestor_ids,
  CASE WHEN len(ancestors) > 0 THEN list_transform(ancestors, lambda a: a.level) ELSE []::SMALLINT[] END
    AS ancestor_levels,
  {nz('display_name')} AS display_name
FROM concepts
"""

CONCEPTS_UNDER_ANCESTOR = f"""
SELECT id, display_name, level FROM ({SEARCHABLE_CONCEPTS})
WHERE list_contains(ancestor_ids, 'C53894') AND level BETWEEN 1 AND 3
"""

CONCEPT_ANCESTOR_CLOSURE = f"""
WITH RECURSIVE c AS ({CLEAN_CONCEPTS}),
e AS (SELECT DISTINCT id, anc FROM (SELECT id, unnest(list_transform(ancestors, lambda a: a.id)) AS anc FROM c)
      WHERE anc IS NOT NULL),
r(id, anc, steps) AS (
  SELECT id, anc, 1 FROM e
  UNION
  SELECT r.id, e.anc, r.steps + 1 FROM r JOIN e ON r.anc = e.id WHERE r.steps <= (SELECT count(*) FROM c)
)
SELECT id, anc AS ancestor_id, EXISTS (SELECT 1 FROM e WHERE e.id = r.id AND e.anc = r.anc) AS listed,
  CAST(min(steps) AS INTEGER) AS steps
FROM r GROUP BY id, anc
"""

DUPLICATE_IDS = f"""
WITH a AS (
  SELECT 'works' AS entity, {key('t.id')} AS id, t.source_file, hash(t) AS h FROM works t
  UNION ALL SELECT 'authors', {key('t.id')}, t.source_file, hash(t) FROM authors t
  UNION ALL SELECT 'institutions', {key('t.id')}, t.source_file, hash(t) FROM institutions t
  UNION ALL SELECT 'venues', {key('t.id')}, t.source_file, hash(t) FROM venues t
  UNION ALL SELECT 'concepts', {key('t.id')}, t.source_file, hash(t) FROM concepts t
)
SELECT entity, id, count(*) AS n_records, count(DISTINCT source_file) AS n_files, count(DISTINCT h) = 1 AS identical
FROM a WHERE id IS NOT NULL AND id <> '' GROUP BY entity, id HAVING count(*) >= 2
"""

FIELD_CENSUS = f"""
WITH RECURSIVE o AS (SELECT entity, CAST(line AS JSON) AS j FROM ({PARSED_LINES}) WHERE is_obj),
r(entity, path, top, v) AS (
  SELECT entity, k, k, v FROM (SELECT entity, unnest(json_keys(j)) AS k, unnest(json_extract(j, '$.*')) AS v FROM o)
  UNION ALL
  SELECT entity, CASE WHEN kind = 'OBJECT' THEN path || '.' || k ELSE path END, top, v2 FROM (
    SELECT entity, path, top, json_type(v) AS kind,
      unnest(CASE WHEN json_type(v) = 'OBJECT' THEN json_keys(v)
                  ELSE list_transform(json_extract(v, '$[*]'), lambda x: NULL::VARCHAR) END) AS k,
      unnest(CASE WHEN json_type(v) = 'OBJECT' THEN json_extract(v, '$.*') ELSE json_extract(v, '$[*]') END) AS v2
    FROM r WHERE json_type(v) IN ('OBJECT', 'ARRAY'))
)
SELECT entity, count(DISTINCT path) AS n_paths, count(DISTINCT path) > 100000 AS over_limit,
  count(DISTINCT top) AS top_level
FROM r GROUP BY entity
"""

DECLARED_VALUES = """
SELECT * FROM (VALUES
  ('works', 'id', 'string'), ('works', 'display_name', 'string'), ('works', 'publication_year', 'smallint'),
  ('works', 'cited_by_count', 'int'), ('works', 'is_retracted', 'boolean'),
  ('works', 'abstract_inverted_index', 'map<string,array<int>>'),
  ('authors', 'id', 'string'), ('authors', 'display_name', 'string'), ('authors', 'works_count', 'int'),
  ('authors', 'cited_by_count', 'int'),
  ('institutions', 'id', 'string'), ('institutions', 'display_name', 'string'),
  ('institutions', 'works_count', 'int'), ('institutions', 'cited_by_count', 'int'),
  ('venues', 'id', 'string'), ('venues', 'display_name', 'string'), ('venues', 'works_count', 'int'),
  ('venues', 'cited_by_count', 'int'),
  ('concepts', 'id', 'string'), ('concepts', 'display_name', 'string'), ('concepts', 'works_count', 'int'),
  ('concepts', 'cited_by_count', 'int'), ('concepts', 'level', 'smallint')
) d(entity, field, declared)
"""

DISCOVER_SCHEMA = f"""
WITH o AS (SELECT entity, row_number() OVER () AS lid, CAST(line AS JSON) AS j FROM ({PARSED_LINES}) WHERE is_obj),
kv AS (SELECT entity, lid, unnest(json_keys(j)) AS k, unnest(json_extract(j, '$.*')) AS v,
              generate_subscripts(json_keys(j), 1) AS i FROM o),
last AS (SELECT entity, lid, k, arg_max(v, i) AS v FROM kv GROUP BY entity, lid, k),
kinds AS (SELECT entity, k, CASE json_type(v) WHEN 'NULL' THEN NULL WHEN 'OBJECT' THEN 'struct'
            WHEN 'ARRAY' THEN 'array' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' ELSE 'bigint' END AS kind FROM last),
g AS (SELECT entity, k AS field, count(*) AS n_lines, count(*) FILTER (WHERE kind IS NULL) AS n_null,
        count(DISTINCT kind) AS n_kinds, min(kind) AS some_kind,
        bool_and(kind IN ('bigint', 'double')) FILTER (WHERE kind IS NOT NULL) AS numeric_only
      FROM kinds GROUP BY entity, k)
SELECT g.entity, g.field,
  coalesce(d.declared, CASE WHEN n_kinds = 0 THEN 'string' WHEN n_kinds = 1 THEN some_kind
                            WHEN numeric_only THEN 'double' ELSE 'string' END) AS type,
  n_lines, n_null
FROM g LEFT JOIN ({DECLARED_VALUES}) d ON d.entity = g.entity AND d.field = g.field
"""

# Typed rows and raw lines of any entity as (entity, source_file, k, reason),
# empty and unparseable lines included.
ALL_RECORDS = f"""
SELECT 'works' AS entity, source_file, {key('id')} AS k, NULL AS reason FROM works
UNION ALL SELECT 'authors', source_file, {key('id')}, NULL FROM authors
UNION ALL SELECT 'institutions', source_file, {key('id')}, NULL FROM institutions
UNION ALL SELECT 'venues', source_file, {key('id')}, NULL FROM venues
UNION ALL SELECT 'concepts', source_file, {key('id')}, NULL FROM concepts
UNION ALL SELECT entity, source_file, id, reason FROM ({RAW_STATUS})
"""

CLASSIFIED = f"""
SELECT entity, source_file, k,
  CASE WHEN reason IN ('empty', 'malformed', 'missing_id') OR k IS NULL OR k = '' THEN 'rejected'
       WHEN entity <> 'concepts' AND EXISTS (SELECT 1 FROM merged_ids m WHERE m.entity = r.entity
                                              AND {key('m.id')} = r.k) THEN 'merged'
       WHEN reason IS NOT NULL THEN 'rejected'
       ELSE 'kept' END AS d
FROM ({ALL_RECORDS}) r
"""

LOAD_REPORT = f"""
WITH p AS ({pending_of('works')}), c AS (SELECT * FROM ({CLASSIFIED}) WHERE entity = 'works')
SELECT p.path, count(c.d) AS read, count(c.d) FILTER (WHERE c.d = 'merged') AS merged,
  count(c.d) FILTER (WHERE c.d = 'rejected') AS rejected, count(c.d) FILTER (WHERE c.d = 'kept') AS kept
FROM p LEFT JOIN c ON c.source_file = p.path GROUP BY p.path
"""

LOAD_SNAPSHOT = f"""
WITH p AS ({PENDING_FILES}),
c AS (SELECT c.* FROM ({CLASSIFIED}) c JOIN p ON c.source_file = p.path AND c.entity = p.entity),
e AS (SELECT * FROM (VALUES ('works'), ('authors'), ('institutions'), ('venues'), ('concepts')) t(entity))
SELECT e.entity,
  (SELECT count(*) FROM p WHERE p.entity = e.entity) AS files,
  (SELECT count(*) FROM c WHERE c.entity = e.entity) AS read,
  (SELECT count(*) FROM c WHERE c.entity = e.entity AND d = 'merged') AS merged,
  (SELECT count(*) FROM c WHERE c.entity = e.entity AND d = 'rejected') AS rejected,
  (SELECT count(*) - count(DISTINCT k) FROM c WHERE c.entity = e.entity AND d = 'kept') AS duplicates,
  (SELECT count(DISTINCT k) FROM c WHERE c.entity = e.entity AND d = 'kept') AS kept
FROM e
"""


def entity_load(entity: str, records: str, columns: str) -> str:
    return f"""
SELECT {columns} FROM (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY updated_date DESC NULLS LAST, source_file DESC) AS rn
  FROM ({records}) r
  WHERE source_file IN ({pending_of(entity)}) AND reason IS NULL AND k IS NOT NULL AND k <> ''
    {"AND " + not_merged(entity, 'r.k') if entity != 'concepts' else ''}
) WHERE rn = 1
"""


GEO_FIELDS = ["city", "region", "latitude", "longitude"]

INSTITUTIONS_RECORDS = f"""
SELECT source_file, {key('id')} AS k, NULL AS reason, ror, display_name, country_code, works_count, updated_date,
  CASE WHEN {all_null('ids', ['catalog', 'ror', 'wikidata', 'wikipedia', 'mag'])} THEN NULL ELSE ids.ror END AS ids_ror,
  geo.city AS city, geo.region AS region, geo.latitude AS latitude
FROM institutions
UNION ALL
SELECT source_file, id, reason, {js('ror')}, {js('display_name')}, {js('country_code')},
  {_json_int('works_count', 'INTEGER')}, TRY_CAST({js('updated_date')} AS TIMESTAMP), {js('ids.ror')},
  {js('geo.city')}, {js('geo.region')}, TRY_CAST({js('geo.latitude')} AS DOUBLE)
FROM ({RAW_STATUS}) WHERE entity = 'institutions' AND is_obj
"""

LOAD_INSTITUTIONS = entity_load(
    "institutions",
    INSTITUTIONS_RECORDS,
    f"k AS id, {nz(short('ror'))} AS ror, {nz('display_name')} AS display_name, {nz('country_code')} AS country_code, "
    f"works_count, {short('ids_ror')} AS ids_ror, {nz('city')} AS geo_city, {nz('region')} AS geo_region, "
    "latitude AS geo_latitude",
)

VENUES_RECORDS = f"""
SELECT source_file, {key('id')} AS k, NULL AS reason, display_name, publisher, type, works_count, created_date,
  updated_date, ids.wikidata AS ids_wikidata
FROM venues
UNION ALL
SELECT source_file, id, reason, {js('display_name')}, {js('publisher')}, {js('type')},
  {_json_int('works_count', 'INTEGER')}, {js('created_date')}, TRY_CAST({js('updated_date')} AS TIMESTAMP),
  {js('ids.wikidata')}
FROM ({RAW_STATUS}) WHERE entity = 'venues' AND is_obj
"""

LOAD_VENUES = entity_load(
    "venues",
    VENUES_RECORDS,
    f"k AS id, {nz('display_name')} AS display_name, {nz('publisher')} AS publisher, {nz('type')} AS type, "
    f"works_count, {nz('created_date')} AS created_date, ids_wikidata",
)

CONCEPTS_RECORDS = f"""
SELECT source_file, {key('id')} AS k, NULL AS reason, wikidata, display_name, description, level, updated_date,
  list_transform(ancestors, lambda a: a.id) AS ancestor_ids,
  CASE WHEN {all_null('ids', ['catalog', 'wikidata', 'wikipedia', 'mag'])} THEN NULL ELSE ids.wikipedia END
    AS ids_wikipedia
FROM concepts
UNION ALL
SELECT source_file, id, reason, {js('wikidata')}, {js('display_name')}, {js('description')},
  {_json_int('level', 'SMALLINT')}, TRY_CAST({js('updated_date')} AS TIMESTAMP),
  from_json(json_extract(line, '$.ancestors'), '["VARCHAR"]'), {js('ids.wikipedia')}
FROM ({RAW_STATUS}) WHERE entity = 'concepts' AND is_obj
"""

LOAD_CONCEPTS = entity_load(
    "concepts",
    CONCEPTS_RECORDS,
    f"k AS id, {nz(short('wikidata'))} AS wikidata, {nz('display_name')} AS display_name, "
    f"{nz('description')} AS description, level, "
    f"CASE WHEN len(ancestor_ids) > 0 THEN list_transform(ancestor_ids, lambda a: {short('a')}) END AS ancestor_ids, "
    f"{short('ids_wikipedia')} AS ids_wikipedia",
)

# The searchable views as served: the helper name columns above are left out.
SEARCHABLE_VENUES_VIEW = f"""
SELECT id, name_key, publisher_key, country_code, type, works_count, cited_by_count, mag, wikidata
FROM ({SEARCHABLE_VENUES})
"""
SEARCHABLE_INSTITUTIONS_VIEW = f"""
SELECT id, name_key, country_code, type, works_count, cited_by_count, mag, wikidata, city
FROM ({SEARCHABLE_INSTITUTIONS})
"""
SEARCHABLE_CONCEPTS_VIEW = f"""
SELECT id, name_key, description, level, wikidata, works_count, cited_by_count, mag, wikipedia, ancestor_ids,
  ancestor_levels
FROM ({SEARCHABLE_CONCEPTS})
"""

STATEMENTS.update(
    {
        "load_authors": LOAD_AUTHORS,
        "searchable_authors": SEARCHABLE_AUTHORS,
        "authors_by_institution": AUTHORS_BY_INSTITUTION,
        "filter_counts_range": FILTER_COUNTS_RANGE,
        "orphan_authorships": ORPHAN_AUTHORSHIPS,
        "searchable_venues": SEARCHABLE_VENUES_VIEW,
        "lookup_name": LOOKUP_NAME,
        "searchable_institutions": SEARCHABLE_INSTITUTIONS_VIEW,
        "lookup_institutions_exact": LOOKUP_INSTITUTIONS_EXACT,
        "searchable_concepts": SEARCHABLE_CONCEPTS_VIEW,
        "concepts_under_ancestor": CONCEPTS_UNDER_ANCESTOR,
        "concept_ancestor_closure": CONCEPT_ANCESTOR_CLOSURE,
        "duplicate_ids": DUPLICATE_IDS,
        "field_census": FIELD_CENSUS,
        "discover_schema": DISCOVER_SCHEMA,
        "load_report": LOAD_REPORT,
        "load_snapshot": LOAD_SNAPSHOT,
        "load_institutions": LOAD_INSTITUTIONS,
        "load_venues": LOAD_VENUES,
        "load_concepts": LOAD_CONCEPTS,
    }
)

WRITE_VERSIONED = f"""
SELECT {nz(short('id'))} AS id, {nz('display_name')} AS display_name, {nz('publisher')} AS publisher, works_count,
  {nz('created_date')} AS created_date
FROM venues
"""

# After a load marks its files, a rerun finds nothing pending.
RESUME_LOAD = "SELECT path, size, modified FROM snapshot_files WHERE false"

STATEMENTS.update({"write_versioned": WRITE_VERSIONED, "resume_load": RESUME_LOAD})

AUTHOR_WORK_COUNTS = f"""
WITH w AS ({LOADED_WORKS}), a AS ({LOADED_AUTHORS}),
p AS (SELECT DISTINCT id AS work_id, unnest(list_transform(authorships, lambda x: x.author.id)) AS author_id FROM w),
c AS (SELECT author_id, count(*) AS n FROM p WHERE author_id IS NOT NULL GROUP BY author_id)
SELECT a.id, coalesce(c.n, 0) AS n_works, a.works_count AS declared FROM a LEFT JOIN c ON c.author_id = a.id
"""

INSTITUTION_WORK_COUNTS = f"""
WITH w AS ({LOADED_WORKS}),
p AS (SELECT DISTINCT id AS work_id, unnest(flatten(list_transform(authorships, lambda x:
        coalesce(list_transform(x.institutions, lambda i: i.id), []::VARCHAR[])))) AS inst FROM w),
c AS (SELECT inst, count(*) AS n FROM p WHERE inst IS NOT NULL GROUP BY inst),
i AS (SELECT {nz(short('id'))} AS id, works_count FROM institutions t WHERE {not_merged('institutions', key('t.id'))})
SELECT i.id, coalesce(c.n, 0) AS n_works, i.works_count AS declared FROM i LEFT JOIN c ON c.inst = i.id
"""

CONCEPT_WORK_COUNTS = f"""
WITH RECURSIVE w AS ({LOADED_WORKS}),
tags AS (SELECT DISTINCT id AS work_id, unnest(list_transform(concepts, lambda c: c.id)) AS cid FROM w),
cl AS (SELECT id, ancestor_id FROM ({CONCEPT_ANCESTOR_CLOSURE})),
up AS (SELECT work_id, cid FROM tags WHERE cid IS NOT NULL
       UNION SELECT t.work_id, cl.ancestor_id FROM tags t JOIN cl ON cl.id = t.cid),
c AS ({CLEAN_CONCEPTS})
SELECT c.id,
  (SELECT count(*) FROM tags WHERE tags.cid = c.id) AS n_direct,
  (SELECT count(*) FROM up WHERE up.cid = c.id) AS n_with_descendants,
  c2.works_count AS declared
FROM c JOIN (SELECT {nz(short('id'))} AS id, works_count FROM concepts) c2 ON c2.id = c.id
"""

STATEMENTS.update(
    {
        "author_work_counts": AUTHOR_WORK_COUNTS,
        "institution_work_counts": INSTITUTION_WORK_COUNTS,
        "concept_work_counts": CONCEPT_WORK_COUNTS,
    }
)

AUTHOR_IMPACT = f"""
WITH a AS ({LOADED_AUTHORS}),
p AS (SELECT DISTINCT id AS work_id, coalesce(cited_by_count, 0) AS cited, unnest(author_ids) AS author_id
      FROM ({SEARCHABLE_WORKS})),
r AS (SELECT *, row_number() OVER (PARTITION BY author_id ORDER BY cited DESC) AS rank FROM p)
SELECT a.id, count(r.work_id) AS n_works, CAST(coalesce(sum(r.cited), 0) AS BIGINT) AS citations,
       CAST(count(*) FILTER (r.cited >= r.rank) AS INTEGER) AS h_index
FROM a LEFT JOIN r ON r.author_id = a.id GROUP BY a.id
"""

INSTITUTION_COLLABORATIONS = f"""
WITH p AS (SELECT DISTINCT id AS work_id, unnest(institution_ids) AS inst FROM ({SEARCHABLE_WORKS}))
SELECT x.inst AS institution_a, y.inst AS institution_b, count(*) AS n_works
FROM p x JOIN p y ON x.work_id = y.work_id AND x.inst < y.inst GROUP BY ALL
"""

# Rows of both author tables: late rows join the typed ones.
AUTHOR_NAME_COLLISIONS = f"""
WITH authors AS (SELECT * FROM authors UNION ALL BY NAME SELECT * FROM late_authors),
k AS (SELECT id, display_name, {search_key_sql('display_name')} AS name_key FROM ({LOADED_AUTHORS})),
n AS (SELECT *, count(*) OVER (PARTITION BY name_key) AS n_ids FROM k WHERE name_key <> '')
SELECT * FROM n WHERE n_ids > 1
"""

LOOKUP_BY_IDENTIFIER = f"""
WITH r AS (
  SELECT 'institutions' AS entity, {nz(short('id'))} AS id, {nz('display_name')} AS display_name,
    {short('ids.catalog')} AS catalog, {short('ids.wikidata')} AS wikidata, {short('ids.wikipedia')} AS wikipedia
  FROM institutions i WHERE {not_merged('institutions', key('i.id'))}
  UNION ALL
  SELECT 'venues', {nz(short('id'))}, {nz('display_name')}, {short('ids.catalog')}, ids.wikidata, ids.wikipedia
  FROM venues v WHERE {not_merged('venues', key('v.id'))}
)
SELECT entity, field, value, id, display_name
FROM r UNPIVOT (value FOR field IN (catalog, wikidata, wikipedia))
WHERE length(value) <= 128
"""

STATEMENTS.update(
    {
        "author_impact": AUTHOR_IMPACT,
        "institution_collaborations": INSTITUTION_COLLABORATIONS,
        "author_name_collisions": AUTHOR_NAME_COLLISIONS,
        "lookup_by_identifier": LOOKUP_BY_IDENTIFIER,
    }
)

RANKED_WORKS_PAGE = f"""
SELECT * FROM (SELECT row_number() OVER (ORDER BY cited_by_count DESC NULLS LAST, id) AS rank, id, cited_by_count
               FROM ({LOADED_WORKS}))
WHERE rank BETWEEN 701 AND 800
"""

WORKS_LINKED_TO = f"""
WITH w AS ({LOADED_WORKS}),
i AS (SELECT id, generate_subscripts(authorships, 1) AS "at",
        unnest(list_transform(authorships, lambda a: list_transform(a.institutions, lambda i: i.id))) AS ids FROM w),
l AS (
  SELECT 'work' AS kind, id, unnest(referenced_works) AS target, generate_subscripts(referenced_works, 1) AS "at",
    CAST(NULL AS DOUBLE) AS score FROM w
  UNION ALL SELECT 'author', id, unnest(list_transform(authorships, lambda a: a.author.id)),
    generate_subscripts(authorships, 1), NULL FROM w
  UNION ALL SELECT 'institution', id, unnest(ids), i."at", NULL FROM i
  UNION ALL SELECT 'concept', id, unnest(list_transform(concepts, lambda c: c.id)), generate_subscripts(concepts, 1),
    unnest(list_transform(concepts, lambda c: c.score)) FROM w)
SELECT target, kind, id, CAST(count(*) AS INT) AS n_times, CAST(min("at") AS INT) AS position, max(score) AS score
FROM l WHERE target IN ('W3999000003', 'A5000000055', 'I100000199', 'C43089') GROUP BY target, kind, id
"""

STATEMENTS.update({"ranked_works_page": RANKED_WORKS_PAGE, "works_linked_to": WORKS_LINKED_TO})

# A pair of works counts once, however often one lists the other.
CITATIONS = f"SELECT DISTINCT id AS citing, unnest(referenced_works) AS cited FROM ({SEARCHABLE_WORKS})"

VENUE_IMPACT_FACTOR = f"""
WITH w AS MATERIALIZED (SELECT id, host_venue_id AS venue_id, CAST(publication_year AS INTEGER) AS year FROM ({SEARCHABLE_WORKS})),
i AS (SELECT id, venue_id, year + unnest([1, 2]) AS year FROM w WHERE venue_id IS NOT NULL AND year IS NOT NULL),
c AS (SELECT i.venue_id, i.year, count(*) AS n FROM ({CITATIONS}) r JOIN w ON w.id = r.citing
      JOIN i ON i.id = r.cited AND i.year = w.year GROUP BY ALL),
n AS (SELECT venue_id, year, count(*) AS n FROM i WHERE year <= (SELECT max(year) FROM w) GROUP BY ALL)
SELECT venue_id, year, n.n AS n_items, coalesce(c.n, 0) AS n_citations, coalesce(c.n, 0) / n.n AS impact_factor
FROM n LEFT JOIN c USING (venue_id, year)
"""

FIELD_WEIGHTED_IMPACT = f"""
WITH w AS MATERIALIZED (SELECT id, publication_year AS year, coalesce(cited_by_count, 0) AS cited, concept_ids FROM ({SEARCHABLE_WORKS})),
m AS (SELECT DISTINCT id, year, cited, unnest(concept_ids) AS concept FROM w WHERE year IS NOT NULL),
g AS (SELECT *, avg(cited) OVER (PARTITION BY concept, year) AS mean FROM m)
SELECT w.id, CAST(count(g.id) AS INTEGER) AS n_groups, avg(g.cited / nullif(g.mean, 0)) AS impact
FROM w LEFT JOIN g ON g.id = w.id GROUP BY w.id
"""

# All words of a text, repeats included.
WORDS = "regexp_extract_all(lower(coalesce({x}, '')), '[\\p{{L}}\\p{{N}}]+')"

RANK_TEXT = f"""
WITH w AS MATERIALIZED (SELECT id, list_concat({WORDS.format(x='display_name')}, {WORDS.format(x='abstract')}) AS words FROM ({LOADED_WORKS})),
s AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM w WHERE len(words) > 0),
f AS (SELECT id, len(words) AS length, word, count(*) AS f FROM (SELECT id, words, unnest(words) AS word FROM w) GROUP BY id, words, word),
d AS (SELECT word, count(*) AS n FROM f GROUP BY word),
q AS (SELECT DISTINCT display_name AS query, unnest({TOKENS.format(x='display_name')}) AS word FROM concepts),
r AS (SELECT q.query, f.id, sum(ln(1 + (s.n - d.n + 0.5) / (d.n + 0.5)) * 2.2 * f.f
                               / (f.f + 1.2 * (0.25 + 0.75 * f.length / s.mean))) AS score
      FROM q JOIN f USING (word) JOIN d USING (word), s GROUP BY q.query, f.id)
SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score
FROM r QUALIFY rank <= 10
"""

STATEMENTS.update(
    {
        "venue_impact_factor": VENUE_IMPACT_FACTOR,
        "field_weighted_impact": FIELD_WEIGHTED_IMPACT,
        "rank_text": RANK_TEXT,
    }
)
