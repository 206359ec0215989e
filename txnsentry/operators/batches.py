"""Split a stored feed into train and test sets by batch arrival order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnsentry.operators.groups import with_row_index
from txnsentry.schema import BATCH, ID
from txnsentry.workspace import materialize


def find_boundary_batch(
    feed: DataFrame, share: float, from_end: bool = False
) -> int | None:
    """Return the ``ceil(share * n)``-th of the feed's ``n`` batches, counting from the end if ``from_end`` is set."""
    batches = with_row_index(feed.select(BATCH).distinct(), [BATCH])
    n_batches = batches.count()
    n_selected = math.ceil(share * n_batches)
    boundary_row = batches.filter(
        col("ordinal") == (n_batches - n_selected if from_end else n_selected - 1)
    ).first()
    return boundary_row[BATCH] if boundary_row else None


def split_by_batch(feed: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets, holding out the latest ``share`` of the batches for testing.

    Transactions resent in a test batch are removed from the training set to prevent data leakage.
    """
    first_test_batch = find_boundary_batch(feed, share, from_end=True)
    is_test = lit(False) if first_test_batch is None else col(BATCH) >= first_test_batch
    test_df = feed.filter(is_test)
    # Materialize the ids so adaptive execution can split a join skewed by a heavily duplicated id.
    return (
        feed.filter(~is_test).join(
            materialize(test_df.select(ID).distinct()), ID, "left_anti"
        ),
        test_df,
    )
