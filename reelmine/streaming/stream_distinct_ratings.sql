-- Each distinct rating event (user, movie, rating with null equal to null, ts) once.
SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings
