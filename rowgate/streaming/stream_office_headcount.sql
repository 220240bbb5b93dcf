SELECT office, city, count(*) AS persons, avg(age) AS mean_age
FROM latest_accepted LEFT JOIN offices USING (office)
WHERE NOT deleted AND office IS NOT NULL
GROUP BY ALL
