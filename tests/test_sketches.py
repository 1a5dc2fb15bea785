"""Approximate counts are exact for small years, whatever the ids look like."""

from campusflow.operators.sketches import approx_distinct_publications


def test_an_empty_publication_id_counts(spark):
    facts = spark.createDataFrame(
        [(2021, "X"), (2021, "Y"), (2021, ""), (2021, "X"), (2022, "")], "year int, publication_id string"
    )
    rows = {r["year"]: r["publications"] for r in approx_distinct_publications(facts).collect()}
    assert rows == {2021: 3, 2022: 1}
