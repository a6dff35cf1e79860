"""Pipeline layers from source to marts, each a DataFrame-to-DataFrame transformation.

Nothing here triggers a job or writes a table, so the layers compose into one Catalyst plan.
"""
