"""DataFrame-to-DataFrame operators over annotations, frames and detections."""
