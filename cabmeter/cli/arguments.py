"""Derive a job's command-line arguments from its signature so that the two stay in sync.

Parameters without a default become positional arguments, and the rest become options. A cleaning profile
expands to options for its year and its upper bounds.
"""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from cabmeter.models.linear import Penalty
from cabmeter.operators.cleaning import CleaningProfile
from cabmeter.plans.serving_models import TRAINING_CONFIGS, TrainingConfig
from cabmeter.streaming.feeder import UNLIMITED, RateLimit
from cabmeter.streaming.surge import SurgePolicy
from cabmeter.streaming.topics import Topic, topic_at

TOPIC_HELP = "a folder, or kafka://servers/name"

_BOUND_FIELDS = ("amount", "distance", "passengers")


def _parse_floats(text: str) -> list[float]:
    return [float(number) for number in text.split(",")]


def _parse_penalty(text: str) -> Penalty:
    alpha, reg_param = _parse_floats(text)
    return Penalty(alpha, reg_param)


def _pace(text: str) -> RateLimit:
    return UNLIMITED if text == "unlimited" else RateLimit(int(text))


def _parse_recipe(name: str) -> TrainingConfig:
    if name not in TRAINING_CONFIGS:
        raise ArgumentTypeError(f"choose from {', '.join(TRAINING_CONFIGS)}")
    return TRAINING_CONFIGS[name]


# Maps each parameter type to its parser function and help text.
_ARGUMENT_PARSERS: dict[Any, tuple[Callable[[str], Any], str | None]] = {
    str: (str, None),
    str | None: (str, None),
    int: (int, "default: %(default)s"),
    float: (float, "default: %(default)s"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    date | None: (date.fromisoformat, "YYYY-MM-DD"),
    Sequence[float]: (_parse_floats, "numbers joined by commas"),
    Penalty: (_parse_penalty, "alpha,reg_param"),
    Sequence[Penalty]: (
        lambda text: [_parse_penalty(pair) for pair in text.split()],
        "'alpha,reg_param ...'",
    ),
    TrainingConfig: (_parse_recipe, " or ".join(TRAINING_CONFIGS)),
    Topic: (topic_at, TOPIC_HELP),
    RateLimit: (_pace, "messages per second, or 'unlimited'; 1 by default"),
    RateLimit
    | None: (
        _pace,
        "messages per second, or 'unlimited'; without it, lines go out at once and in no order",
    ),
    SurgePolicy
    | None: (
        lambda text: SurgePolicy(*_parse_floats(text)),
        "sensitivity,inertia,lowest,highest,evidence",
    ),
}


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    ]


def add_arguments(parser: ArgumentParser, job: Callable) -> None:
    """Add an argument to the parser for each job parameter except ``spark``."""
    for parameter in _get_job_parameters(job):
        option = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is CleaningProfile:
            _add_profile_arguments(parser, parameter.default)
        elif parameter.annotation is bool:
            parser.add_argument(
                option, action=BooleanOptionalAction, default=parameter.default
            )
        else:
            parse_fn, help_text = _ARGUMENT_PARSERS[parameter.annotation]
            name = parameter.name if parameter.default is parameter.empty else option
            parser.add_argument(
                name, type=parse_fn, default=parameter.default, help=help_text
            )


def _add_profile_arguments(parser: ArgumentParser, profile: CleaningProfile) -> None:
    group = parser.add_argument_group("cleaning")
    group.add_argument(
        "--year", type=int, default=profile.year, help="default: %(default)s"
    )
    for name in _BOUND_FIELDS:
        upper_bound = getattr(profile, name).below
        group.add_argument(
            f"--{name}-below",
            type=float,
            default=upper_bound,
            help="default: %(default)s",
        )


def build_job_kwargs(job: Callable, args: Namespace) -> dict[str, Any]:
    """Build a job's keyword arguments from the parsed command-line arguments."""
    return {
        parameter.name: (
            _apply_profile_overrides(parameter.default, args)
            if parameter.annotation is CleaningProfile
            else getattr(args, parameter.name)
        )
        for parameter in _get_job_parameters(job)
    }


def _apply_profile_overrides(
    profile: CleaningProfile, args: Namespace
) -> CleaningProfile:
    bounds = {
        name: replace(getattr(profile, name), below=getattr(args, f"{name}_below"))
        for name in _BOUND_FIELDS
    }
    return replace(profile, year=args.year, **bounds)
