"""Text preprocessing for language model training: filtering, scoring, cleaning and packing.

Every operator takes a DataFrame with a bigint `doc_id` and a string `text`, and reads no other
column unless documented. Extra columns may therefore have any name: reports drop them, and
filters pass them through unchanged. Both `doc_id` and `text` may contain duplicates and nulls.
"""
