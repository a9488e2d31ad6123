"""Run the same test against several sets of raw tables."""

import inspect
from functools import partial, wraps

from bankloom.session import run_concurrently


def on_every_data_set(test):
    """Decorate a test to run once per ``data_dir``: the sample, edge-case and empty tables.

    The calls run concurrently because Spark scheduling overhead dominates the runtime on small data.
    """

    @wraps(test)
    def wrapper(spark, data_dirs, **kwargs):
        def run_on_data_set(name):
            try:
                test(spark, data_dirs[name], **kwargs)
            except Exception as error:
                raise AssertionError(f"Failed on the {name} tables") from error

        run_concurrently(
            spark,
            [partial(run_on_data_set, name) for name in ("sf0.01", "awkward", "empty")],
        )

    signature = inspect.signature(test)
    spark_param, data_dir_param, *other_params = signature.parameters.values()
    wrapper.__signature__ = signature.replace(
        parameters=[
            spark_param,
            data_dir_param.replace(name="data_dirs"),
            *other_params,
        ]
    )
    return wrapper
