"""Reference SQL (DuckDB) for the filter audit, over views named after the tables."""

FILTER_INTERACTIONS_SQL = r"""
WITH texts AS (
    SELECT d.doc_id, coalesce(d.lang, '') AS part, coalesce(d.text, '') AS t,
           list_filter(regexp_split_to_array(coalesce(d.text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words,
           coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic
    FROM documents d LEFT JOIN labels l USING (doc_id)),
failed AS (
    SELECT doc_id, part, good, toxic, {
        'A': len(words) < 100,
        'B': 100 * len(list_distinct(words)) < 80 * len(words),
        'C': 100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 10 * length(t),
        'D': regexp_matches(t, '[#$%&*|]'),
        'E': row_number() OVER (PARTITION BY t ORDER BY doc_id) > 1} AS f
    FROM texts),
fails AS (
    SELECT doc_id, part, good, toxic, concat(if(f.A, 'A', ''), if(f.B, 'B', ''), if(f.C, 'C', ''),
                                             if(f.D, 'D', ''), if(f.E, 'E', '')) AS fails FROM failed),
letters(x) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
steps AS (SELECT filter_order, unnest([1, 2, 3, 4, 5]) AS step FROM orders),
stopped AS (  -- the step at which a document goes, 6 if it stays
    SELECT part, good, toxic, fails, filter_order,
           list_min([if(contains(fails, substr(filter_order, s, 1)), s, 6) FOR s IN [1, 2, 3, 4, 5]]) AS gone
    FROM fails, orders),
counted AS (
    SELECT part, filter_order, step, substr(filter_order, step, 1) AS letter,
           count(*) FILTER (gone > step) AS kept, count(*) FILTER (gone = step) AS removed,
           count(*) FILTER (gone < step AND contains(fails, substr(filter_order, step, 1))) AS redundant,
           count(*) FILTER (fails = substr(filter_order, step, 1)) AS unique_fails,
           count(*) FILTER (gone = step AND good) AS good_lost, count(*) FILTER (gone = step AND toxic) AS toxic_lost
    FROM stopped JOIN steps USING (filter_order) GROUP BY ALL)
SELECT part, filter_order, step::INT AS step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""
