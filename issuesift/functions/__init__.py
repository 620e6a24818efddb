"""Column expressions: native Spark SQL functions composed into the typing,
matching and text rules the jobs share.  Everything here returns a `Column`,
so it runs inside whole-stage code generation with no Python in the hot path.
"""
