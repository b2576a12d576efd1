"""Clean and validate sales staff records for the employee dimension."""

from pyspark.sql import DataFrame

from starwright.functions.dates import read_us_day
from starwright.functions.text import initial, is_not_blank, normalize_id
from starwright.model.schema import DIM_EMPLOYEE
from starwright.operators.screening import ValidationResult, missing, screen


def filter_has_employee_id(raw_employees: DataFrame) -> DataFrame:
    """Keep rows with a non-blank employee id."""
    return raw_employees.filter(is_not_blank("employee_id"))


def clean_employees(raw_employees: DataFrame) -> ValidationResult:
    """Build employee dimension rows without surrogate keys.

    Rows with a missing name are rejected, while invalid dates become null.
    """
    accepted, rejected = screen(
        filter_has_employee_id(raw_employees), missing("full_name")
    )
    employees = accepted.select(
        DIM_EMPLOYEE.clean("employee_id"),
        DIM_EMPLOYEE.clean("full_name"),
        initial("gender").alias("gender"),
        DIM_EMPLOYEE.clean("category"),
        read_us_day("hire_date").alias("hire_date"),
        read_us_day("birth_date").alias("birth_date"),
        DIM_EMPLOYEE.clean("education_level"),
    )
    return ValidationResult(employees, rejected)


def employee_attributes(raw_employees: DataFrame, *columns: str) -> DataFrame:
    """Return the normalized `employee_id` and the given columns for each valid employee."""
    employees = clean_employees(raw_employees).accepted
    return employees.select(normalize_id("employee_id").alias("employee_id"), *columns)
