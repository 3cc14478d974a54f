"""Employee and department reports of the training exercises.

Departments are a small fixed table and are broadcast after counting them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.load import broadcast_if_small

# Title keywords and their department, first match wins.
DEPARTMENT_RULES = (("Mark", "Marketing"), ("Eng", "Engineering"), ("Hum", "Human Resources"))


def _departments(departments: DataFrame) -> DataFrame:
    return broadcast_if_small(departments.select("department_id", F.col("name").alias("department")))


def staff_inner_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Employees whose department exists, with its name."""
    joined = employees.join(_departments(departments), "department_id", "inner")
    return joined.select("employee_id", "name", "job_title", "department")


def staff_left_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every employee with its department name, NULL when it has none."""
    joined = employees.join(_departments(departments), "department_id", "left")
    return joined.select("employee_id", "name", "job_title", "department")


def staff_right_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """Every department with its employees, including departments without any."""
    joined = employees.select("employee_id", "name", "department_id").join(
        departments.select("department_id", F.col("name").alias("department")), "department_id", "right"
    )
    return joined.select("department_id", "department", "employee_id", "name")


def staff_full_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """All employees and all departments, matched where possible."""
    e = employees.select("employee_id", "name", F.col("department_id").alias("e_dep"))
    d = departments.select("department_id", F.col("name").alias("department"))
    joined = e.join(d, e["e_dep"] == d["department_id"], "full")
    return joined.select("employee_id", "name", "department_id", "department")


def birth_date_parts(employees: DataFrame, as_of: _dt.date = _dt.date(2018, 1, 1)) -> DataFrame:
    """Birth date parts and the calendar years between the birth year and ``as_of``'s year."""
    b = F.col("birth_date")
    return employees.select(
        "employee_id",
        "birth_date",
        F.month(b).cast("int").alias("birth_month"),
        F.year(b).cast("int").alias("birth_year"),
        F.date_format(b, "MMMM").alias("month_name"),
        (F.lit(as_of.year) - F.year(b)).cast("int").alias("year_difference"),
    )


def headcount_by_title(employees: DataFrame, patterns: tuple[str, ...] | None = None) -> DataFrame:
    """Employees per job title, optionally only titles containing any pattern (ignoring case)."""
    rows = employees
    if patterns:
        cond = None
        for p in patterns:
            c = F.lower("job_title").contains(p.lower())
            cond = c if cond is None else cond | c
        rows = rows.where(cond)
    counts = rows.groupBy("job_title").agg(F.count(F.lit(1)).cast("bigint").alias("employees"))
    return counts.orderBy(F.desc("employees"), "job_title")


def headcount_by_department(employees: DataFrame, rules=DEPARTMENT_RULES) -> DataFrame:
    """Employees counted into departments by the first keyword their title contains."""
    label = None
    for keyword, department in rules:
        cond = F.lower("job_title").contains(keyword.lower())
        label = F.when(cond, F.lit(department)) if label is None else label.when(cond, F.lit(department))
    labelled = employees.select(label.alias("department")).where(F.col("department").isNotNull())
    return labelled.groupBy("department").agg(F.count(F.lit(1)).cast("bigint").alias("employees"))
