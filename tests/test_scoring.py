import datetime as dt

START = dt.datetime(2024, 1, 4, 19)


def test_stored_predictions_are_shown_without_a_model(spark, tmp_path):
    from demandcast.columns import PREDICTION_SCHEMA
    from demandcast.plans import prediction
    folder = str(tmp_path / "predictions")
    assert prediction.stored_prediction_overview(spark, folder).count() == 0
    rows = [("5871.10", START + dt.timedelta(hours=h), float(p)) for h, p in enumerate([1, 4, 4, 2])] + [("5871.1", START, -1.0)]
    prediction.write_predictions(spark.createDataFrame(rows, PREDICTION_SCHEMA), folder)
    found = {r[0]: tuple(r)[1:] for r in prediction.stored_prediction_overview(spark, folder).collect()}
    hour = dt.timedelta(hours=1)
    assert found == {"5871.10": (4, START, START + 3 * hour, 11.0, START + hour), "5871.1": (1, START, START, -1.0, START)}
    assert [r["position"] for r in prediction.station_prediction_series(spark, folder, "5871.10").orderBy("datetime").collect()] == [1, 2, 3, 4]
    assert prediction.prediction_station_list(spark, folder).count() == 2
