-- Out-degree of every linking node; links with a null destination are left out.
SELECT src AS node, CAST(count(*) AS BIGINT) AS out_degree FROM links WHERE dst IS NOT NULL GROUP BY src
