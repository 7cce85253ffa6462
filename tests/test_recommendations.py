"""Film recommendations do not depend on how many customers are scored at once."""

from __future__ import annotations

import oracle
from clickcart.plans import behaviour


def test_customers_scored_a_few_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(behaviour, "SCORES_AT_ONCE", 7000)  # seven customers at a catalogue of 1,000 films
    data = oracle.scale_dir("sf0.01")
    ok, message = oracle.compare(behaviour.film_recommendations(spark, data), behaviour.FILM_RECOMMENDATIONS_SQL, data)
    assert ok, message
