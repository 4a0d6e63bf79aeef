"""SQL of the expected results (DuckDB dialect) for the media reports, compared with the Spark jobs in tests."""

POPULARITY_RANKS = """
SELECT tconst, title_type, num_votes, CAST(rank() OVER (ORDER BY num_votes DESC) AS INTEGER) AS popularity_rank,
  CAST(rank() OVER (PARTITION BY title_type ORDER BY num_votes DESC) AS INTEGER) AS type_rank
FROM titles WHERE num_votes IS NOT NULL
"""

CONTENT_BY_TYPE = """
SELECT title_type, count(*) AS titles, avg(average_rating) AS mean_rating, quantile_cont(average_rating, 0.5) AS median_rating,
  min(average_rating) AS min_rating, max(average_rating) AS max_rating, CAST(trunc(avg(num_votes)) AS BIGINT) AS mean_votes,
  sum(num_votes) AS total_votes
FROM titles WHERE average_rating IS NOT NULL AND num_votes IS NOT NULL GROUP BY title_type
"""

TITLES_BY_DECADE = """
WITH t AS (SELECT *, TRY_CAST(CASE WHEN start_year = '\\N' THEN NULL ELSE start_year END AS INTEGER) AS y,
             TRY_CAST(CASE WHEN runtime_minutes = '\\N' THEN NULL ELSE runtime_minutes END AS INTEGER) AS rt FROM titles)
SELECT CAST(floor(y / 10) * 10 AS INTEGER) AS decade, count(*) AS titles, count(average_rating) AS rated,
  avg(average_rating) AS mean_rating, avg(rt) AS mean_runtime, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes
FROM t WHERE y BETWEEN 1900 AND 2025 GROUP BY 1
"""

TOP_RATED_FILMS = """
SELECT CAST(row_number() OVER (ORDER BY average_rating DESC, num_votes DESC, tconst) AS INTEGER) AS rank, tconst, primary_title,
  TRY_CAST(CASE WHEN start_year = '\\N' THEN NULL ELSE start_year END AS INTEGER) AS start_year, average_rating, num_votes
FROM titles WHERE title_type = 'movie' AND average_rating IS NOT NULL AND num_votes >= 10000
ORDER BY average_rating DESC, num_votes DESC, tconst LIMIT 250
"""

_GENRES = """
g0 AS (SELECT tconst, average_rating, num_votes,
         list_filter(list_transform(string_split(CASE WHEN genres = '\\N' THEN NULL ELSE genres END, ','),
                                    lambda x: regexp_replace(x, '^\\s+|\\s+$', '', 'g')), lambda x: x <> '' AND x <> '\\N') AS gl FROM titles),
g AS (SELECT DISTINCT tconst, average_rating, num_votes, unnest(gl) AS genre FROM g0)
"""

GENRE_ANALYSIS = "WITH " + _GENRES + """,
p AS (SELECT genre, count(*) AS titles, count(average_rating) AS rated, avg(average_rating) AS mean_rating,
        CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes FROM g GROUP BY genre)
SELECT genre, titles, rated, mean_rating, total_votes, CAST(rank() OVER (ORDER BY titles DESC) AS INTEGER) AS size_rank,
  CAST(CASE WHEN titles >= 100 AND mean_rating IS NOT NULL
       THEN rank() OVER (PARTITION BY titles >= 100 AND mean_rating IS NOT NULL ORDER BY mean_rating DESC) END AS INTEGER) AS rating_rank
FROM p
"""

RATING_BINS = """
WITH b AS (SELECT * FROM (VALUES ('(0, 2]', 1, 0, 2), ('(2, 4]', 2, 2, 4), ('(4, 5]', 3, 4, 5), ('(5, 6]', 4, 5, 6),
                                 ('(6, 7]', 5, 6, 7), ('(7, 8]', 6, 7, 8), ('(8, 9]', 7, 8, 9), ('(9, 10]', 8, 9, 10)) v(bin, bin_order, lo, hi))
SELECT bin, CAST(bin_order AS INTEGER) AS bin_order,
  (SELECT count(*) FROM titles t WHERE t.average_rating > b.lo AND t.average_rating <= b.hi) AS titles
FROM b
"""

TALENT_LEADERS = """
WITH k AS (SELECT c.* FROM credits c WHERE c.tconst IN (SELECT tconst FROM titles)),
names AS (SELECT nconst, min(primary_name) AS primary_name FROM k GROUP BY nconst),
p AS (SELECT DISTINCT CASE WHEN category IN ('actor', 'actress') THEN 'actor' WHEN category = 'director' THEN 'director' END AS role,
        nconst, tconst FROM k),
c AS (SELECT role, nconst, count(*) AS n FROM p WHERE role IS NOT NULL GROUP BY role, nconst),
ar AS (SELECT p.nconst, count(*) AS n, avg(t.average_rating) AS v FROM p JOIN titles t ON p.tconst = t.tconst
       WHERE p.role = 'actor' AND t.average_rating IS NOT NULL GROUP BY p.nconst),
l AS (SELECT 'actor_credits' AS list, nconst, CAST(n AS DOUBLE) AS value FROM c WHERE role = 'actor' AND n >= 5
      UNION ALL SELECT 'director_credits', nconst, CAST(n AS DOUBLE) FROM c WHERE role = 'director' AND n >= 3
      UNION ALL SELECT 'actor_rating', nconst, v FROM ar WHERE n >= 10),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY list ORDER BY value DESC, nconst) AS INTEGER) AS rank FROM l)
SELECT list, rank, r.nconst, names.primary_name, value FROM r LEFT JOIN names USING (nconst) WHERE rank <= 10
"""

PROLIFIC_ACTORS = """
WITH a AS (SELECT DISTINCT nconst, tconst FROM credits WHERE category IN ('actor', 'actress')),
j AS (SELECT a.nconst, t.average_rating, t.num_votes FROM a JOIN titles t ON a.tconst = t.tconst WHERE t.average_rating IS NOT NULL),
g AS (SELECT nconst, count(*) AS rated_titles, avg(average_rating) AS mean_rating, CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes
      FROM j GROUP BY nconst HAVING count(*) >= 10),
n AS (SELECT nconst, min(primary_name) AS primary_name FROM credits GROUP BY nconst)
SELECT CAST(row_number() OVER (ORDER BY rated_titles DESC, mean_rating DESC, g.nconst) AS INTEGER) AS rank, g.nconst, n.primary_name,
  rated_titles, mean_rating, total_votes
FROM g LEFT JOIN n ON g.nconst = n.nconst ORDER BY rated_titles DESC, mean_rating DESC, g.nconst LIMIT 100
"""

TITLES_BY_YEAR = """
WITH t AS (SELECT *, TRY_CAST(start_year AS INTEGER) AS year, TRY_CAST(runtime_minutes AS INTEGER) AS runtime FROM titles)
SELECT year, count(*) AS titles, count(average_rating) AS rated, avg(average_rating) AS mean_rating, avg(runtime) AS mean_runtime,
  CAST(coalesce(sum(num_votes), 0) AS BIGINT) AS total_votes
FROM t WHERE year BETWEEN 2015 AND 2025 GROUP BY year
"""
