"""DataFrame -> DataFrame transforms: cleaning, reports, measures and checks.

Every transform is lazy: it builds a logical plan from Spark's own expressions and
triggers no job.
"""
