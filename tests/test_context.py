"""The history of a rating's movie, across the borders of the periods that are summed up."""

from cinerank.operators import context

DAY = 86_400


def test_one_total_for_a_month_of_ratings(spark, monkeypatch):
    written = []
    monkeypatch.setattr(context, "materialize", lambda df, name: written.append(df) or df)
    ratings = spark.createDataFrame([(d, d % 7, 1, float(1 + d % 5), d * DAY) for d in range(75)],
                                    "event_id long, user_id long, item_id long, rating float, ts long")
    got = context.rating_context(ratings).orderBy("event_id").collect()
    assert written[0].drop("event_id", "user_id", "rating", "ts").distinct().count() == 3
    values = [1 + d % 5 for d in range(75)]
    for d, row in enumerate(got):
        assert (row.n_item, row.n_user, row.n_pair) == (d, d // 7, d // 7)
        assert row.item_mean == (sum(values[:d]) / d if d else None)
        assert row.idle_s == (7 * DAY if d >= 7 else None)
