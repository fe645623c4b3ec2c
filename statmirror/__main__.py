from statmirror.cli import main

raise SystemExit(main())
