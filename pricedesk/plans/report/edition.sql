-- Which edition of the report the other statements compute.
SELECT false AS basic, false AS legacy
