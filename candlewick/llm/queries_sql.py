"""DuckDB reference queries for the :mod:`candlewick.llm.queries` results expressible in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_GROUPS = f"""
    WITH RECURSIVE
    sets AS MATERIALIZED (
        SELECT doc_id, list_distinct([
            array_to_string(words[n:n + 3], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 3, sign(len(words))))]) AS shingles
        FROM (SELECT doc_id, {_WORDS.format(_LOWER)} AS words FROM documents)),
    held AS MATERIALIZED (SELECT doc_id, len(shingles) size, unnest(shingles) shingle FROM sets),
    links AS MATERIALIZED (
        SELECT a.doc_id AS here, b.doc_id AS there FROM held a JOIN held b USING (shingle)
        GROUP BY here, there, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT doc_id, there FROM reach JOIN links ON here = other)
    SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id,
           doc_id = component_id AS kept
    FROM sets JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles"""
