"""Every plan by name, for the command line and for tests."""

import inspect
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from railclock.plans import (
    audits,
    estimates,
    geography,
    ingestion,
    prediction,
    publications,
    rankings,
    services,
    statistics,
    streams,
    timing,
    views,
    weather,
)
from railclock.units import Unit

# A plan takes a session, a folder or selection of tables, and any options by name.
Plan = Callable[..., DataFrame]

_PLAN_MODULES = (
    ingestion,
    views,
    audits,
    publications,
    timing,
    geography,
    services,
    rankings,
    statistics,
    weather,
    estimates,
    prediction,
    streams,
)


def discover_plans() -> dict[str, Plan]:
    """The public functions of the plan modules, topic by topic."""
    return {
        name: function
        for topic in _PLAN_MODULES
        for name, function in vars(topic).items()
        if inspect.isfunction(function)
        and function.__module__ == topic.__name__
        and not name.startswith("_")
    }


def get_plan_options(plan: Plan) -> dict[str, object]:
    """The options of a plan, with their defaults."""
    _, _, *options = inspect.signature(plan).parameters.values()
    return {option.name: option.default for option in options}


def parse_options(plan: Plan, texts: Mapping[str, str]) -> dict[str, object]:
    """Options given as text, in the types of their defaults; lists are separated by commas."""
    defaults = get_plan_options(plan)
    if unknown := sorted(texts.keys() - defaults.keys()):
        known = ", ".join(defaults) or "none"
        raise ValueError(
            f"{plan.__name__} has no option {', '.join(unknown)}; it has {known}"
        )
    return {
        name: _parse_option_value(defaults[name], text) for name, text in texts.items()
    }


def _parse_option_value(default: object, text: str) -> object:
    if isinstance(default, Unit):
        return Unit.of_file(text)
    if isinstance(default, str | int | float):
        return type(default)(text)
    return [_parse_option_value(default[0], item) for item in text.split(",")]
