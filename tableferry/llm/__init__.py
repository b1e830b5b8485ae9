"""Text preparation for LLM training: filtering, deduplication, decontamination, mixing and token output.

Operators read only the specified columns, so other columns may have any name. Null text is treated as
empty. IDs may be null or duplicated: a document is identified by the combination of its ID and text.
"""

from tableferry.session import register_pickle_by_value

register_pickle_by_value(__name__)
