-- Rehearse a crash: store some years but not their markers, run again, and list the markers.
-- uses: backfill_markers
SELECT * FROM backfill_markers
