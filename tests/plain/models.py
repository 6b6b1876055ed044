"""Reference implementations of the linear model jobs, fitted directly to the example rows."""

import math
from hashlib import md5

import numpy as np

from tests.plain.world import (
    group_by_key,
    is_valid_coordinate,
    drop_nulls,
    mean,
    tokenize,
)


class LinearModel:
    """Linear model (three weights, intercept) with min-max scaled year, latitude, longitude and label."""

    def __init__(self, span, bounds, coefficients=None):
        self.span = span
        self.bounds = bounds
        self.coefficients = coefficients

    @classmethod
    def around(cls, examples, span=3, years=(1990, 2050)):
        columns = list(zip(*examples))[3:]
        return cls(span, [years, *((min(values), max(values)) for values in columns)])

    @classmethod
    def saved(cls, row):
        return cls(row[1], [row[8:10], row[10:12], row[12:14], row[6:8]], row[2:6])

    def scale(self, value, column_index):
        low, high = self.bounds[column_index]
        return self.span * (value - low) / (high - low) if high != low else 0.0

    def inputs(self, *features):
        return [
            *(
                self.scale(value, column_index)
                for column_index, value in enumerate(features)
            ),
            1.0,
        ]

    def fitted(self, examples, penalty=10):
        """Return a ridge model fitted by least squares with one extra L2 penalty row per coefficient."""
        penalty_rows = math.sqrt(penalty * len(examples)) * np.eye(4)
        design_matrix = np.vstack(
            [[self.inputs(*row[2:5]) for row in examples], penalty_rows]
        )
        labels = [*(self.scale(row.prcp, 3) for row in examples), 0, 0, 0, 0]
        return LinearModel(
            self.span, self.bounds, np.linalg.lstsq(design_matrix, labels)[0].tolist()
        )

    def score(self, *features):
        return float(np.dot(self.inputs(*features), self.coefficients))

    def predict(self, *features):
        low, high = self.bounds[3]
        return (
            low + self.score(*features) / self.span * (high - low)
            if self.span
            else None
        )

    def mse(self, examples):
        return mean(
            (self.score(*row[2:5]) - self.scale(row.prcp, 3)) ** 2 for row in examples
        )

    def rmse(self, examples):
        errors = (self.predict(*row[2:5]) - row.prcp for row in examples)
        return math.sqrt(mean(error**2 for error in errors)) if self.span else None


def _hash_example(example):
    return int(md5(f"0|{example.station}|{example.yy}".encode()).hexdigest()[:8], 16)


def _fit_main_model(dataset):
    """Fit the ridge model on the training split and return it with the holdout examples."""
    splits = group_by_key(
        (_hash_example(row) / 2**32 < 0.8, row) for row in dataset.examples
    )
    return LinearModel.around(dataset.examples).fitted(splits[True]), splits[False]


def _coordinate_bounds(rows):
    columns = [row.latitude for row in rows], [row.longitude for row in rows]
    return [(min(values), max(values)) for values in columns]


def country_forecast(dataset):
    model, _ = _fit_main_model(dataset)
    model.bounds[1:3] = _coordinate_bounds(dataset.entries)
    forecasts = group_by_key(
        (tokenize(country)[0], model.score(2020, *entry[2:]) / 3 * 8000)
        for entry in dataset.entries
        for country in dataset.countries(entry.station)
    )
    return [(country, mean(values)) for country, values in forecasts.items()]


def gradient_descent_fit(dataset):
    examples = [
        row._replace(prcp=math.copysign(math.floor(abs(row.prcp) + 0.5), row.prcp))
        for row in dataset.examples
    ]
    scaler = LinearModel.around(examples, span=1, years=(1950, 2050))
    train_rows = [row for row in examples if _hash_example(row) / 2**32 < 0.6]
    x = np.array([scaler.inputs(*row[2:5])[:3] for row in train_rows])
    labels = np.array([scaler.scale(row.prcp, 3) for row in train_rows])
    weights = np.zeros(3)
    with np.errstate(all="ignore"):
        for t in range(1, 5001):
            step = 0.1 / math.sqrt(t) * ((x @ weights - labels) @ x) / len(x)
            weights = weights - step
            if t >= 2 and math.hypot(*step) < 0.001 * max(1, math.hypot(*weights)):
                break
        yield t, *weights.tolist(), float(np.mean((x @ weights - labels) ** 2))


def country_models(dataset):
    for code, rows in group_by_key(
        (row.station[:2], row) for row in dataset.examples
    ).items():
        model = LinearModel.around(dataset.examples).fitted(rows)
        yield code, len(rows), *model.coefficients, model.mse(rows)


def scaling_bounds(dataset):
    _, (south, north), (west, east), label_bounds = LinearModel.around(
        dataset.examples
    ).bounds
    yield "training", len(dataset.examples), *label_bounds, south, north, west, east, 0
    in_bounds = [
        south <= lat <= north and west <= lon <= east
        for _, _, lat, lon in dataset.entries
    ]
    lat_bounds, lon_bounds = _coordinate_bounds(dataset.entries)
    yield "catalogue", len(
        in_bounds
    ), None, None, *lat_bounds, *lon_bounds, in_bounds.count(False)


def holdout_predictions(dataset):
    model, holdout = _fit_main_model(dataset)
    return [(*row[1:], model.predict(*row[2:5])) for row in holdout]


def holdout_error_by_country(dataset):
    model, holdout = _fit_main_model(dataset)
    for code, rows in group_by_key((row.station[:2], row) for row in holdout).items():
        mean_prediction = mean(model.predict(*row[2:5]) for row in rows)
        yield code, len(rows), mean(
            row.prcp for row in rows
        ), mean_prediction, model.rmse(rows)


def saved_model_evaluation(dataset):
    for model_row in dataset.tables["saved_models"]:
        model = LinearModel.saved(model_row)
        for yy, rows in group_by_key((row.yy, row) for row in dataset.examples).items():
            yield model_row[0], yy, len(rows), model.mse(rows), model.rmse(rows)


def penalty_cross_validation(dataset):
    examples, errors = dataset.examples, {}
    for penalty in (10.0, 1.0, 0.1, 0.01, 0.001):
        errors[penalty] = 0.0
        for fold, test_rows in group_by_key(
            (_hash_example(row) % 5, row) for row in examples
        ).items():
            train_rows = [row for row in examples if _hash_example(row) % 5 != fold]
            model = LinearModel.around(examples).fitted(train_rows, penalty)
            errors[penalty] += model.mse(test_rows) * len(test_rows) / len(examples)
    for penalty, error in errors.items():
        yield penalty, len(examples), error, penalty == min(errors, key=errors.get)


def forecast_backtest(dataset):
    for yy, test_rows in group_by_key(
        (row.yy, row) for row in dataset.examples
    ).items():
        if train_rows := [row for row in dataset.examples if row.yy < yy]:
            by_station = group_by_key((row.station, row.prcp) for row in train_rows)
            labels = [row.prcp for row in train_rows]
            naive_mse = mean(
                (mean(by_station.get(row.station, labels)) - row.prcp) ** 2
                for row in test_rows
            )
            model = LinearModel.around(train_rows).fitted(train_rows)
            yield yy, len(train_rows), len(test_rows), model.rmse(test_rows), math.sqrt(
                naive_mse
            )


def country_drought_outlook(dataset):
    model = LinearModel.saved(max(dataset.tables["saved_models"]))
    forecasts = group_by_key(
        (country, model.predict(2020, *entry[2:]))
        for entry in dataset.entries
        for country in dataset.countries(entry.station)
    )
    for country, years in dataset.history.items():
        if drop_nulls(years.values()) and country in forecasts:
            normal = mean(years.values())
            forecast = mean(forecasts[country])
            yield country, normal, forecast, (
                100 * forecast / normal if normal > 0 else None
            )


def stream_request_scoring(dataset):
    models = {row[0]: LinearModel.saved(row) for row in dataset.tables["saved_models"]}
    for request in dataset.requests:
        if request.yy is None or not is_valid_coordinate(*request[4:]):
            yield request.request_id, "bad_input", None
        elif request.model_id not in models:
            yield request.request_id, "unknown_model", None
        else:
            yield request.request_id, "ok", models[request.model_id].predict(
                *request[3:]
            )
