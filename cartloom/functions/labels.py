"""Report labels for weekdays, time slots and check results."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names indexed by order_dow (0 = Sunday).
DAY_NAMES = ("Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi")
SHORT_DAY_NAMES = ("Dim", "Lun", "Mar", "Mer", "Jeu", "Ven", "Sam")

# Inclusive hour range of each time slot; all other hours fall in the night slot.
DAYTIME_SLOTS = {"Matin": (6, 11), "Apres-midi": (12, 17), "Soir": (18, 21)}
NIGHT_SLOT = "Nuit"
TIME_SLOTS = (*DAYTIME_SLOTS, NIGHT_SLOT)


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs."""
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def day_name(names: Sequence = DAY_NAMES) -> Column:
    """Map ``order_dow`` to its weekday name. Null or out-of-range values map to Saturday."""
    weekday = F.col("order_dow")
    return first_match(
        ((weekday == dow, name) for dow, name in enumerate(names[:-1])), names[-1]
    )


def time_slot(names: Sequence = TIME_SLOTS) -> Column:
    """Map ``order_hour_of_day`` to its time slot. Null or out-of-range values map to the night slot."""
    daytime_conditions = (
        F.col("order_hour_of_day").between(*bounds) for bounds in DAYTIME_SLOTS.values()
    )
    return first_match(zip(daytime_conditions, names[:-1], strict=True), names[-1])


def in_time_slots(slots: Sequence[str]) -> Column:
    """Build a time slot filter, adding an hour range for Parquet predicate pushdown unless night is included."""
    hour_bounds = [hour for slot in slots for hour in DAYTIME_SLOTS.get(slot, ())]
    slot_filter = time_slot().isin(list(slots))
    if NIGHT_SLOT in slots or not hour_bounds:
        return slot_filter
    return (
        F.col("order_hour_of_day").between(min(hour_bounds), max(hour_bounds))
        & slot_filter
    )


def cohort(first_order_number: Column) -> Column:
    """Label a customer as new if their history starts at order number 1, and as existing otherwise."""
    return F.when(first_order_number == 1, "Nouveau").otherwise("Existant")


def check_status(violations: Column) -> Column:
    return F.when(violations == 0, "OK").otherwise("ECHEC")


def label_position(label: Column | str, labels: Iterable[str]) -> Column:
    """Return the 1-based position of ``label`` in ``labels``, for sorting rows in display order."""
    return F.array_position(
        F.lit(list(labels)), F.col(label) if isinstance(label, str) else label
    )
