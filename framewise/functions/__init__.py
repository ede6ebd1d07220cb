"""Column expressions: boxes, images, media time, numbering and model shapes."""
