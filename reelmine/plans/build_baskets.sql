-- One basket per user: every rated movie id, once per rating row, ascending.
SELECT user_id AS basket_id, list_sort(list(movie_id)) AS items FROM ratings GROUP BY user_id
