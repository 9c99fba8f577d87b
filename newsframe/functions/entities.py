"""Column names and expressions for the small set of entities tracked in the daily trends."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsframe.functions.text import holds

MENTIONS_PREFIX = "mentions_"


def mention_column_name(entity: str) -> str:
    """Return an entity's mention column name, e.g. `mentions_bi_rate` for `BI rate`."""
    return MENTIONS_PREFIX + entity.lower().replace(" ", "_")


def mention_column_name_expr(entity: Column | str) -> Column:
    """Apply `mention_column_name` logic to a column of entity names, such as user input."""
    return F.concat(
        F.lit(MENTIONS_PREFIX), F.replace(F.lower(entity), F.lit(" "), F.lit("_"))
    )


def mention_column_names(entities: Sequence[str]) -> list[str]:
    """Return the mention column names, raising ValueError if there are none or any collide."""
    columns = [mention_column_name(entity) for entity in entities]
    if not columns or len(set(columns)) < len(columns):
        raise ValueError(
            f"entities must be distinct and at least one, got {list(entities)}"
        )
    return columns


def explode_entities(
    entities: Sequence[str], **column_fns: Callable[[str], Column]
) -> Column:
    """Generate one row per entity: `entity`, `priority` (list index) and each of `column_fns`."""
    structs = [
        F.struct(
            F.lit(entity).alias("entity"),
            F.lit(priority).alias("priority"),
            *[column_fn(entity).alias(name) for name, column_fn in column_fns.items()],
        )
        for priority, entity in enumerate(entities)
    ]
    return F.inline(F.array(*structs))


def find_entities(text_col: str, entities: Sequence[str]) -> Column:
    """Return the entities mentioned in a text column, with the spelling and order of `entities`."""
    return F.array_compact(
        F.array(*[F.when(holds(text_col, name), name) for name in entities])
    )


def find_first_entity(text_col: str, entities: Sequence[str]) -> Column:
    """Return the first of `entities` that is mentioned in a text column, or null."""
    return F.coalesce(*[F.when(holds(text_col, name), name) for name in entities])
