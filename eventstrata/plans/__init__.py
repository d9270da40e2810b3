"""Jobs built from the operators: target resolution, ingest, medallion runs and replays."""
