-- The time table under its documented column names.
SELECT time_stamp AS start_time, hour, day, weekofyear AS week, month, year, weekday FROM {{time_dimension}} AS t
