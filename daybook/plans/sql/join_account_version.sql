SELECT * EXCLUDE (reduced_course) FROM $join_rate_asof
