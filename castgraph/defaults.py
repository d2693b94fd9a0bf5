"""Default parameter values shared by the jobs."""

# The person from whom distances are measured, and the maximum search depth.
ORIGIN_NAME = "Quorvane, Teldric (I)"
MAX_HOPS = 6

# Inclusive range of release years used to filter credits.
FIRST_YEAR = 2011
LAST_YEAR = 2016

# A cohort identifies a person's source list. Reports use 0 for both cohorts combined.
ALL_COHORTS = 0
ACTORS = 1
ACTRESSES = 2
COHORT_NAMES = {ACTORS: "actors", ACTRESSES: "actresses"}
COHORTS = tuple(COHORT_NAMES)
