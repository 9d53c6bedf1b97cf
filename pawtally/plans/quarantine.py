"""Write validation results to accepted and quarantine tables."""

from __future__ import annotations

from pawtally.operators.validation import ValidationResult
from pawtally.sources.versioned import overwrite_table
from pawtally.workspace import run_concurrently


def publish_validation_result(
    result: ValidationResult, output_path: str
) -> ValidationResult:
    """Write accepted and rejected rows as two tables under ``output_path`` and read both back."""
    return ValidationResult(
        *run_concurrently(
            result.accepted.sparkSession,
            lambda: overwrite_table(result.accepted, f"{output_path}/accepted"),
            lambda: overwrite_table(result.rejected, f"{output_path}/quarantine"),
        )
    )
