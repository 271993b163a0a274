"""Shared command-line options and their conversion to command arguments."""

import argparse
import inspect
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenderflow import schemas
from tenderflow.functions.clock import TIME_FORMAT
from tenderflow.functions.costs import FEE_WEIGHT
from tenderflow.jobs.ingest import load_export_files
from tenderflow.models.provider import ForestSettings
from tenderflow.models.selection import CANDIDATE_DEPTHS
from tenderflow.models.serving import RequestRules
from tenderflow.operators.features import FEATURES_WITHOUT_FEE, MODEL_FEATURES
from tenderflow.operators.fees import create_fee_schedule
from tenderflow.operators.updates import add_precedence_columns
from tenderflow.sources.csv_exports import watch_export_files
from tenderflow.sources.requests import read_request_lines, stream_request_lines
from tenderflow.sources.tables import stream_parquet
from tenderflow.sources.versions import find_current_version
from tenderflow.sources.workbooks import read_workbooks
from tenderflow.streaming.scoring import CORRECTIONS_PER_MODEL

# Help text for parameters that take a single string, usually a path.
_ARGUMENT_HELP = {
    "attempts": "Parquet table of attempts, or the output folder of a job that publishes one",
    "workbooks": "folder of .xlsx exports",
    "exports": "CSV export, a folder of them, or the output folder of convert-workbooks",
    "updates": "Parquet table of late and corrected attempts",
    "requests": "JSON lines, one request each; or a table whose name ends in .parquet",
    "body": "one request as JSON",
    "suggestions": "Parquet log of what outside models suggested",
    "exports_inbox": "folder in which CSV exports arrive",
    "attempts_inbox": "folder in which Parquet files of attempts arrive",
    "updates_inbox": "folder in which Parquet files of updates arrive",
    "requests_inbox": "folder in which JSON lines arrive; Parquet if its name ends in .parquet",
    "suggestions_inbox": "folder in which Parquet files of suggestions arrive",
    "models": "folder in which the model, preprocessor or routing table is published",
    "output": "folder to publish into; a stream also keeps its progress there",
    "data": "folder that holds the input tables as <name>.parquet",
    "source": "output folder of a job or stream",
    "as_of": "a time such as '2024-03-05 17:04:09'",
    "name": "name of the query or table",
}

# Parameters configured by optional flags, with the ``add_argument`` kwargs for each flag.
_PARAMETER_OPTIONS = {
    "spark": {},
    "fees": {
        "--fees": {"help": "Parquet fee schedule to use instead of the built-in one"}
    },
    "time_formats": {
        "--time-formats": {
            "nargs": "+",
            "default": [TIME_FORMAT],
            "help": "accepted layouts of times, made of yyyy, MM, dd, HH, mm and ss",
        }
    },
    "fee_weight": {
        "--fee-weight": {
            "type": float,
            "default": FEE_WEIGHT,
            "help": "charge per unit of fee",
        }
    },
    "features": {
        "--without-fee": {
            "action": "store_true",
            "help": "leave out the fee; it leaks the label",
        }
    },
    "forest": {
        "--trees": {
            "type": int,
            "default": ForestSettings.trees,
            "help": "trees in the forest",
        },
        "--max-depth": {
            "type": int,
            "default": ForestSettings.max_depth,
            "help": "at most 30",
        },
        "--seed": {
            "type": int,
            "default": ForestSettings.seed,
            "help": "seed of the forest",
        },
        "--max-training-rows": {
            "type": int,
            "default": ForestSettings.max_training_rows,
            "help": "size of the sample that a forest learns from",
        },
        "--tasks": {
            "type": int,
            "default": ForestSettings.tasks,
            "help": "tasks per forest",
        },
        "--parallelism": {
            "type": int,
            "default": ForestSettings.parallelism,
            "help": "models that are fitted at a time",
        },
    },
    "learn_categories": {
        "--learn-categories": {
            "action": "store_true",
            "help": "flag every country and card found",
        }
    },
    "retrain_every": {
        "--retrain-every": {
            "type": int,
            "default": CORRECTIONS_PER_MODEL,
            "help": "corrections between two trainings",
        }
    },
    "depths": {
        "--depths": {
            "type": int,
            "nargs": "+",
            "default": CANDIDATE_DEPTHS,
            "help": "those to try",
        }
    },
    "rules": {
        "--fee-key": {
            "choices": ["card", "named_psp"],
            "default": RequestRules.fee_key,
            "help": "what names the provider whose fee a request gets",
        },
        "--ignore-categories": {
            "action": "store_true",
            "help": "set no country or card flags",
        },
    },
    "interval": {
        "--interval": {
            "help": "keep running and look this often, e.g. '1 minute'; else catch up"
        }
    },
}


def add_parameter_options(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add the command-line options for one command parameter to ``parser``."""
    if parameter.name == "attempts":
        source_group = parser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--attempts", help=_ARGUMENT_HELP["attempts"])
        source_group.add_argument("--exports", help=_ARGUMENT_HELP["exports"])
    elif parameter.name == "stored":
        parser.add_argument(
            "--attempts", required=True, help=_ARGUMENT_HELP["attempts"]
        )
    elif parameter.name in _ARGUMENT_HELP:
        flag = "--" + parameter.name.replace("_", "-")
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            flag, required=is_required, help=_ARGUMENT_HELP[parameter.name]
        )
    else:
        for flag, kwargs in _PARAMETER_OPTIONS[parameter.name].items():
            parser.add_argument(flag, **kwargs)


@dataclass(frozen=True)
class CommandInputs:
    """Resolves command parameters by name. Those without a matching method are passed through."""

    session: SparkSession
    given: argparse.Namespace

    def get(self, name: str) -> object:
        return (
            getattr(self, name)() if hasattr(self, name) else getattr(self.given, name)
        )

    def spark(self) -> SparkSession:
        return self.session

    def workbooks(self) -> DataFrame:
        return read_workbooks(self.session, self.given.workbooks)

    def attempts(self) -> DataFrame:
        if self.given.exports:
            staging_dir = f"{self.given.output}/loaded"
            version = load_export_files(self.session, self.given.exports, staging_dir)
            return version.read("attempts").select(*schemas.ATTEMPT_COLUMNS)
        return self.stored().select(*schemas.ATTEMPT_COLUMNS)

    def stored(self) -> DataFrame:
        """Read the attempts table, including the precedence columns from earlier updates."""
        path = self._locate(self.given.attempts, "attempts")
        df = add_precedence_columns(self.session.read.parquet(path))
        return df.select(*schemas.UPDATES.names).to(schemas.UPDATES)

    def fees(self) -> DataFrame:
        if self.given.fees:
            return self._parquet(self.given.fees, schemas.FEES)
        return create_fee_schedule(self.session)

    def updates(self) -> DataFrame:
        return self._parquet(self.given.updates, schemas.UPDATES)

    def suggestions(self) -> DataFrame:
        return self._parquet(self.given.suggestions, schemas.SUGGESTIONS)

    def requests(self) -> DataFrame:
        if _is_parquet(self.given.requests):
            return self._parquet(self.given.requests, schemas.REQUESTS)
        return read_request_lines(self.session, self.given.requests)

    def exports_inbox(self) -> DataFrame:
        return watch_export_files(self.session, self.given.exports_inbox)

    def attempts_inbox(self) -> DataFrame:
        return stream_parquet(self.session, self.given.attempts_inbox, schemas.ATTEMPTS)

    def updates_inbox(self) -> DataFrame:
        return stream_parquet(self.session, self.given.updates_inbox, schemas.UPDATES)

    def suggestions_inbox(self) -> DataFrame:
        return stream_parquet(
            self.session, self.given.suggestions_inbox, schemas.SUGGESTIONS
        )

    def requests_inbox(self) -> DataFrame:
        if _is_parquet(self.given.requests_inbox):
            return stream_parquet(
                self.session, self.given.requests_inbox, schemas.REQUESTS
            )
        return stream_request_lines(self.session, self.given.requests_inbox)

    def features(self) -> tuple[str, ...]:
        return FEATURES_WITHOUT_FEE if self.given.without_fee else MODEL_FEATURES

    def forest(self) -> ForestSettings:
        return ForestSettings(
            *(getattr(self.given, f.name) for f in fields(ForestSettings))
        )

    def rules(self) -> RequestRules:
        return RequestRules(
            self.given.fee_key, category_flags=not self.given.ignore_categories
        )

    def _locate(self, path: str, table_name: str) -> str:
        """Return the table's location if ``path`` is a job's output directory, else ``path``."""
        version = find_current_version(self.session, path)
        return version.location(table_name) if version else path

    def _parquet(self, path: str, schema: StructType) -> DataFrame:
        """Read Parquet as ``schema``. Unlike ``read.schema()``, this fails on a missing column."""
        return self.session.read.parquet(path).select(*schema.names).to(schema)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
