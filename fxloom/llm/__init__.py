"""Operators that turn a crawl into training text: quality rules, duplicate
removal, decontamination, extraction, scoring, counting and mixing."""
