"""Column expressions shared by the jobs; all are built-in Spark functions."""

from replyscope.functions.hours import response_hours, whole_hours
from replyscope.functions.links import message_url, wall_post_url
from replyscope.functions.markers import contains_any, yes_no
from replyscope.functions.timestamps import (
    API_FORMAT,
    DATABASE_FORMAT,
    REPORT_FORMAT,
    parse_api_time,
    parse_created_at,
    render_api,
    render_database,
    render_report,
    serial_date,
)

__all__ = [
    "API_FORMAT",
    "DATABASE_FORMAT",
    "REPORT_FORMAT",
    "contains_any",
    "message_url",
    "parse_api_time",
    "parse_created_at",
    "render_api",
    "render_database",
    "render_report",
    "response_hours",
    "serial_date",
    "wall_post_url",
    "whole_hours",
    "yes_no",
]
