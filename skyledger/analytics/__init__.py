"""Dashboard queries, computed over all flights rather than a sample.

Most functions take a DataFrame of flights with the dimension attributes they need, so they compose with
`selection.Slice`. They also accept the pre-aggregated output of `measures.aggregate_measures`.
"""
