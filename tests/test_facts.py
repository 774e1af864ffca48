"""Stated figures, and the served figure nearest to each."""

from parkstream.operators.facts import stated_figures
from parkstream.plans import chat as P


def test_figures_belong_to_the_last_name_before_them(spark):
    # Replies made up for the test.
    replies = [
        (1, "North Garage is 40% full, West North Garage 50%, later 60%."), (1, "North Garage is 40% full"), (2, "90% of drivers like North Garage"),
        (3, "North Garage 12.5% or 1234567890% or 7 % or 0085%"), (4, "north garage 5%"), (5, "North Garage12%"), (6, None), (7, "Été Garage: 3%, Garage 4%")]
    garages = spark.createDataFrame([("North Garage",), ("West North Garage",), ("Garage",), ("Été Garage",), ("",)], "garage_name string")
    found = stated_figures(spark.createDataFrame(replies, "message_id long, response string"), garages)
    assert sorted(map(tuple, found.collect())) == [
        (1, "North Garage", 40), (1, "West North Garage", 50), (1, "West North Garage", 60), (3, "North Garage", 85), (5, "North Garage", 12),
        (7, "Garage", 4), (7, "Été Garage", 3)]


def test_differences_equal_a_plain_search(spark, medium):
    served = {}
    for r in P.serve_requests(spark, medium).filter("status = 'ok'").collect():
        served.setdefault((r.message_id, r.name), []).append(r.value)
    got = P.answer_fact_check(spark, medium).collect()
    assert got and any(r.served is not None for r in got)
    for r in got:
        best = min(served.get((r.message_id, r.garage_name), []), key=lambda v: (abs(v - r.quoted), v), default=None)
        assert (r.served, r.difference) == (best, None if best is None else r.quoted - best)
