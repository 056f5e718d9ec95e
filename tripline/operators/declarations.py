"""Parse user-defined checks for any model from a TOML file.

    [staging.no_time_travel]
    kind = "expression"
    expression = "dropoff_datetime >= pickup_datetime"
    where = "store_and_fwd_flag = 'N'"

Each TOML table is named ``<model>.<check_name>``. ``where`` restricts a check of any kind to matching
rows, and the remaining keys are passed to the function that ``kind`` selects from ``CHECK_FACTORIES``.
"""

from __future__ import annotations

import tomllib

from tripline.operators import checks

CHECK_FACTORIES = {
    "expression": checks.expression_is_true,
    "not_null": checks.not_null,
    "no_nulls": checks.no_nulls_in_columns,
    "unique": checks.unique,
    "between": checks.between,
    "positive": checks.positive,
    "non_negative": checks.non_negative,
    "accepted_values": checks.accepted_values,
}


def _build_check(
    qualified_name: str, kind: str | None = None, where: str = "TRUE", **kwargs: object
) -> checks.Check:
    if kind not in CHECK_FACTORIES:
        raise ValueError(
            f"{qualified_name} needs a kind out of {', '.join(CHECK_FACTORIES)}"
        )
    try:
        return CHECK_FACTORIES[kind](**kwargs).where(where)
    except TypeError as error:
        raise ValueError(
            f"{qualified_name} has the wrong keys for its kind: {error}"
        ) from error


def parse_checks(toml_text: str) -> dict[str, dict[str, checks.Check]]:
    """Parse TOML into checks keyed by model and check name. Invalid declarations raise before any check runs."""
    return {
        model: {
            name: _build_check(f"{model}.{name}", **config)
            for name, config in suite.items()
        }
        for model, suite in tomllib.loads(toml_text).items()
    }
