-- Time dimension with one row per distinct non-NULL start time.
SELECT DISTINCT * FROM {{time_dimension}} t WHERE time_stamp IS NOT NULL
