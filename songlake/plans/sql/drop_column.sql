-- The users columns of each identity's newest play.
SELECT userId, firstName, lastName, gender, level FROM {{filter_rank_one}} r
