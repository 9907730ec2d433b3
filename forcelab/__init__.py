"""forcelab: Spark jobs over structural-analysis results of building columns.

The package joins column forces to their geometry, sections and groups, filters
them by group, story and load case, computes force envelopes per story, element,
stack and model together with the rows that govern them, and reads, edits and
generates concrete column design files (``.SCO`` text) as tables of lines.

Sub-packages:

* ``functions`` -- ``Column -> Column`` scalar expressions (numbers, stories,
  sections, paths, cell typing, number formatting).
* ``sources`` -- readers for the sheet tables, workbooks and design files.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks.
* ``plans`` -- end-to-end jobs that take ``(spark, root)`` and return a result.
* ``sinks`` -- CSV reports, design-file folders and ZIP archives.
* ``streaming`` -- incremental loads driven by Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
