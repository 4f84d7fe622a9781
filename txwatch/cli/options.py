"""Shared CLI options, the settings derived from them, and command registration."""

import argparse
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from txwatch.config import RuleLimits
from txwatch.jobs.bronze import arrived_between, read_by_arrival_date
from txwatch.jobs.models import get_model_registry
from txwatch.ml.models import Model, load_starter_model
from txwatch.sources.inputs import Inputs
from txwatch.sources.lake import Lake
from txwatch.sources.topics import RAW_TOPIC, Topic, open_topic

Options = dict[str, dict[str, Any]]


def _pair(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def key_value_option(metavar: str, help_text: str) -> dict[str, Any]:
    """Return the argparse definition of a repeatable KEY=VALUE option."""
    return {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": metavar,
        "help": help_text,
    }


_DEFAULT_LIMITS = RuleLimits()

DATE = {"type": date.fromisoformat, "metavar": "DATE"}
LAKE: Options = {
    "--lake": {
        "required": True,
        "help": "root of the tables, models and checkpoints to write",
    }
}
INPUT_OPTIONS: Options = {
    "--inputs": {
        "default": ".",
        "help": "folder that holds each input table as NAME.parquet",
    }
}
PAYMENT_OPTIONS: Options = INPUT_OPTIONS | {
    "--bronze": {
        "metavar": "LAKE",
        "help": "take the payments from a monitor's bronze table, not from the inputs",
    },
    "--arrived-from": DATE
    | {
        "default": date.min,
        "help": "take only the payments that arrived on or after this date",
    },
    "--arrived-to": DATE
    | {
        "default": date.max,
        "help": "take only the payments that arrived on or before this date",
    },
}
TOPIC_OPTIONS: Options = {
    "--topic": {
        "default": RAW_TOPIC,
        "help": "topic of the payment messages (default: %(default)s)",
    },
    "--topic-option": key_value_option(
        "KEY=VALUE",
        "option for Spark's Kafka or file source, such as maxOffsetsPerTrigger",
    ),
}
DESTINATION_OPTIONS: Options = {
    "--destination": {"required": True, "help": "kafka://HOST:PORT, or a folder"}
}
MODEL_OPTIONS: Options = {
    "--alias": {
        "help": "use the lake's model of this alias, such as champion, not the starter model"
    }
}
LIMIT_OPTIONS: Options = {
    "--type-limit": key_value_option(
        "TYPE=AMOUNT", "amount above which a payment of this type is suspect"
    ),
    "--atm-limit": {"type": float, "default": _DEFAULT_LIMITS.atm_limit},
    "--card-testing-below": {
        "type": float,
        "default": _DEFAULT_LIMITS.card_testing_below,
    },
    "--high-risk-countries": {
        "nargs": "*",
        "default": _DEFAULT_LIMITS.high_risk_countries,
        "metavar": "COUNTRY",
    },
}


@dataclass(frozen=True)
class Settings:
    """Job inputs and configuration built from the parsed CLI arguments in ``given``."""

    spark: SparkSession
    given: argparse.Namespace

    @property
    def lake(self) -> Lake:
        return Lake(self.spark, self.given.lake)

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.given.inputs)

    @property
    def transactions(self) -> DataFrame:
        date_range = self.given.arrived_from, self.given.arrived_to
        if self.given.bronze:
            return read_by_arrival_date(
                Lake(self.spark, self.given.bronze), *date_range
            )
        return self.inputs.read("transactions").where(arrived_between(*date_range))

    @property
    def limits(self) -> RuleLimits:
        args = self.given
        type_limits = {
            **_DEFAULT_LIMITS.type_limits,
            **{txn_type: float(amount) for txn_type, amount in args.type_limit},
        }
        return RuleLimits(
            type_limits,
            args.atm_limit,
            args.card_testing_below,
            tuple(args.high_risk_countries),
        )

    @property
    def model(self) -> Model:
        return (
            get_model_registry(self.lake).load_alias(self.given.alias)
            if self.given.alias
            else load_starter_model()
        )

    def topic(self, address: str, name: str | None = None) -> Topic:
        return open_topic(
            self.spark, address, name or self.given.topic, dict(self.given.topic_option)
        )


Command = Callable[[Settings], None]


@dataclass
class CommandRegistry:
    """Decorator that registers a function as a subcommand, using its name for the command and its docstring for help."""

    registered: list[tuple[Command, Options]] = field(default_factory=list)

    def __call__(self, options: Options) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self.registered.append((handler, options))
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        for handler, options in self.registered:
            name = handler.__name__.replace("_", "-")
            summary = handler.__doc__
            parser = subparsers.add_parser(name, help=summary, description=summary)
            parser.set_defaults(run=handler)
            for flag, definition in options.items():
                parser.add_argument(flag, **definition)
